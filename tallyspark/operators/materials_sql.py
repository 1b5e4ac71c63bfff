"""Material and delivery reports restated as DuckDB SQL over the raw tables.

A second implementation used by the tests to check the Spark jobs.
"""

from __future__ import annotations

from ..config import MATERIAL_MEASURES, MATERIAL_TEXT_COLUMNS
from .orders_sql import _scrub


def _amount(c: str) -> str:
    s = f"replace({_scrub(c)}, ',', '')"
    return f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST({s} AS DOUBLE) ELSE 0.0 END"


def _round2(x: str) -> str:
    return f"(printf('%.2f', {x})::DOUBLE + 0.0)"


CONFORMED_MATERIALS_CTE = f"""
conformed AS (
  SELECT batch_id, row_no, upload_time, original_filename,
         {", ".join(f"{_scrub(c)} AS {c}" for c in MATERIAL_TEXT_COLUMNS)},
         {", ".join(f"{_amount(m)} AS {m}" for m in MATERIAL_MEASURES)}
  FROM ad_material_rows
)"""

CONFORM_MATERIALS_SQL = f"WITH {CONFORMED_MATERIALS_CTE} SELECT * FROM conformed"

MATERIAL_BATCH_LIST_SQL = """
WITH b AS (
  SELECT batch_id, max(upload_time) AS upload_time, max(original_filename) AS original_filename,
         CAST(count(*) AS BIGINT) AS record_count
  FROM ad_material_rows GROUP BY batch_id
)
SELECT *, CAST(row_number() OVER (ORDER BY upload_time DESC, batch_id DESC) AS INTEGER) AS rank FROM b
"""

CREATIVE_LIFECYCLE_SQL = f"""WITH {CONFORMED_MATERIALS_CTE}
SELECT material_id,
       min({{'t': upload_time, 'b': batch_id}}).b AS first_batch_id,
       max({{'t': upload_time, 'b': batch_id}}).b AS last_batch_id,
       min({{'t': upload_time, 'b': batch_id}}).t AS first_seen,
       max({{'t': upload_time, 'b': batch_id}}).t AS last_seen,
       CAST(count(DISTINCT batch_id) AS BIGINT) AS batches_present,
       CAST(count(*) AS BIGINT) AS row_count
FROM conformed GROUP BY material_id
"""

_MEASURES_DESC = ", ".join(f"{m} DESC" for m in MATERIAL_MEASURES)

MATERIAL_DIFF_PREVIOUS_SQL = f"""WITH {CONFORMED_MATERIALS_CTE},
reduced AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, material_id ORDER BY {_MEASURES_DESC}, row_no ASC) AS rn
    FROM conformed) WHERE rn = 1
),
batches AS (SELECT batch_id, max(upload_time) AS t FROM conformed GROUP BY batch_id),
target AS (SELECT batch_id, t FROM batches ORDER BY t DESC, batch_id DESC LIMIT 1),
cur AS (SELECT r.* FROM reduced r JOIN target g ON r.batch_id = g.batch_id),
base AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT r.*, row_number() OVER (PARTITION BY r.material_id ORDER BY r.upload_time DESC, r.batch_id DESC) AS rn
    FROM reduced r JOIN target g ON r.upload_time < g.t OR (r.upload_time = g.t AND r.batch_id < g.batch_id)
  ) WHERE rn = 1
)
SELECT c.material_id, c.material_name, c.tags, c.material_create_time, c.upload_time,
       b.batch_id AS baseline_batch_id,
       {", ".join(f"{_round2(f'c.{m}')} AS current_{m}" for m in MATERIAL_MEASURES)},
       {", ".join(f"CASE WHEN b.material_id IS NULL THEN 0.0 ELSE {_round2(f'c.{m} - b.{m}')} END AS diff_{m}" for m in MATERIAL_MEASURES)}
FROM cur c LEFT JOIN base b ON c.material_id = b.material_id
"""

SYNC_SUMMARY_SQL = """
WITH asked AS (
  SELECT DISTINCT request_id, k AS ukey
  FROM (SELECT request_id, unnest(video_keys) AS k FROM sync_requests WHERE len(video_keys) > 0)
  WHERE k IS NOT NULL
),
delivered AS (SELECT DISTINCT request_id, ukey FROM delivery_receipts WHERE ok)
SELECT a.request_id, CAST(count(*) AS BIGINT) AS requested,
       CAST(count(d.ukey) AS BIGINT) AS success_count,
       CAST(count(*) - count(d.ukey) AS BIGINT) AS fail_count
FROM asked a LEFT JOIN delivered d ON a.request_id = d.request_id AND a.ukey = d.ukey
GROUP BY a.request_id
"""
