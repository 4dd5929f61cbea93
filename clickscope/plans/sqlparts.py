"""Shared fragments of the reference SQL (DuckDB dialect) that tests compare jobs with.

The fragments restate the jobs' rules in plain SQL; the composed queries
live as constants next to the job they describe.
"""


def split_ids_sql(c: str) -> str:
    """Java-style split of comma-joined ids: trailing empties dropped, '' -> [''], ',,' -> []."""
    return (
        f"(CASE WHEN {c} IS NULL THEN NULL WHEN regexp_full_match({c}, ',+') THEN []::VARCHAR[] "
        f"WHEN {c} = '' THEN [''] ELSE string_split(regexp_replace({c}, ',+$', ''), ',') END)"
    )


KIND_SQL = (
    "(CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click' "
    "WHEN order_category_ids IS NOT NULL THEN 'order' "
    "WHEN pay_category_ids IS NOT NULL THEN 'pay' END)"
)

CATEGORIES_SQL = (
    f"(CASE {KIND_SQL} WHEN 'click' THEN [CAST(click_category_id AS VARCHAR)] "
    f"WHEN 'order' THEN {split_ids_sql('order_category_ids')} "
    f"WHEN 'pay' THEN {split_ids_sql('pay_category_ids')} END)"
)


def percent_sql(x: str) -> str:
    """Ratio as '0.00%' text, half-even on the exact double."""
    return f"printf('%.2f%%', ({x}) * 100)"


def cohort_sql(start_date=None, end_date=None, start_age=20, end_age=50, extra_user_cols="") -> str:
    """SELECT of cohort actions (action columns plus optional user columns)."""
    conds = ["TRUE"]
    if start_date:
        conds.append(f"a.date >= '{start_date}'")
    if end_date:
        conds.append(f"a.date <= '{end_date}'")
    if start_age is not None and start_age > 0:
        conds.append(f"u.age >= {int(start_age)}")
    if end_age is not None and end_age > 0:
        conds.append(f"u.age <= {int(end_age)}")
    extra = f", {extra_user_cols}" if extra_user_cols else ""
    return (
        "SELECT a.*" + extra + " FROM user_visit_action a JOIN user_info u ON a.user_id = u.user_id WHERE "
        + " AND ".join(conds)
    )


def ordered_steps_sql(source: str, keys: str = "session_id") -> str:
    """Rows of ``source`` numbered in session order (action_time, page_id) as column rn."""
    return (
        f"SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY action_time, page_id) AS rn "
        f"FROM ({source})"
    )


def transitions_sql(source: str, keys: str = "session_id") -> str:
    """(keys..., from_page, to_page) pairs of neighbouring rows of ``source``."""
    return (
        f"SELECT {keys}, page_id AS from_page, "
        f"lead(page_id) OVER (PARTITION BY {keys} ORDER BY action_time, page_id) AS to_page FROM ({source})"
    )
