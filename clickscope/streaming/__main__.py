"""Run the live ad-click blacklist from the command line.

    python -m clickscope.streaming /shared/state/blacklist --servers broker:9092 --topic ads_log

Runs until it is stopped. Started again on the same state folder, it goes
on where it was. With ``--once`` it ends when all messages so far are
counted.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from clickscope.operators.ads import DEFAULT_THRESHOLD
from clickscope.sources.messages import kafka_ad_log
from clickscope.streaming.ads import ad_log_stream, start_blacklist
from clickscope.streaming.runner import AVAILABLE_NOW, run_until_done


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clickscope.streaming", description="Run the live ad-click blacklist.")
    parser.add_argument("state_dir", help="shared folder for counters, bans and read positions")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--servers", help="Kafka servers that hold the message log")
    source.add_argument("--data-dir", help="data folder whose ads_log files are read as they arrive")
    parser.add_argument("--topic", default="ads_log", help="Kafka topic of the message log")
    parser.add_argument("--threshold", type=int, default=DEFAULT_THRESHOLD, help="clicks per day on one ad that ban a user")
    parser.add_argument("--once", action="store_true", help="end when all messages so far are counted")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("clickscope blacklist").getOrCreate()
    log = kafka_ad_log(spark, args.servers, args.topic) if args.servers else ad_log_stream(spark, args.data_dir)
    run_until_done(start_blacklist(log, args.state_dir, args.threshold, AVAILABLE_NOW if args.once else None))


if __name__ == "__main__":
    main()
