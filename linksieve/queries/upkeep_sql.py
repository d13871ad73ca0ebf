"""DuckDB SQL equivalents of the queries in :mod:`linksieve.queries.upkeep`."""

from linksieve.queries.common_sql import (
    CHECKED_LINES,
    CSV_FIELDS,
    LATEST_UPDATES,
    with_naive_bayes,
)

_DECIMAL = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def _infer_type(field: str) -> str:
    def all_match(condition: str) -> str:
        return f"bool_and({condition}) FILTER (is_record AND {field} IS NOT NULL)"

    is_integer = f"regexp_full_match({field}, '[+-]?[0-9]+')"
    is_decimal = f"regexp_full_match({field}, '{_DECIMAL}')"
    return f"""CASE
        WHEN {all_match(f"{is_integer} AND try_cast({field} AS INT) IS NOT NULL")} THEN 'int'
        WHEN {all_match(f"{is_integer} AND try_cast({field} AS BIGINT) IS NOT NULL")} THEN 'bigint'
        WHEN {all_match(is_decimal)} THEN 'double'
        ELSE 'string' END"""


FILE_TYPES = f"""
SELECT file_name, count(*) FILTER (is_record) AS n_records,
    {_infer_type("_c0")} AS url_type, {_infer_type("_c1")} AS label_type
FROM (SELECT *, line_no > 1 AND has_content AS is_record FROM ({CSV_FIELDS}))
GROUP BY file_name"""

LINE_STATUSES = f"""
SELECT file_name, line_no, status, CASE WHEN status = 'ok' THEN _c0 END AS url,
    CASE WHEN status = 'ok' THEN _c1::INT END AS label
FROM ({CHECKED_LINES})"""

MERGED_LABELS = f"""
SELECT url_id, CASE WHEN update_id IS NULL THEN base.url ELSE winner.url END AS url,
    CASE WHEN update_id IS NULL THEN base.label ELSE winner.label END AS label, feed, update_id
FROM labeled_urls AS base FULL JOIN ({LATEST_UPDATES}) AS winner USING (url_id)
WHERE change_type IS DISTINCT FROM 'remove'"""

CORRECTED_ROWS = (
    f"SELECT url_id AS id, url, label FROM ({MERGED_LABELS}) WHERE label IN (0, 1)"
)

REFRESHED_MODEL = f"{with_naive_bayes(CORRECTED_ROWS)} SELECT * FROM model"
