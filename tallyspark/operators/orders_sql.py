"""The order pipeline restated as DuckDB SQL, over the raw tables as views.

These statements are an independent second implementation used by the tests:
they derive the same detail lines, snapshots and reports from
``order_uploads``, ``order_export_rows`` and ``shop_directory`` with plain SQL,
so a misreading shared by two implementations is less likely to go unseen.
"""

from __future__ import annotations

from ..config import (
    HEADER_RENAMES,
    NO_CLAIM,
    PLATFORM_NAMES,
    REFUNDING,
    REQUIRED_HEADERS,
)

# Unicode white space (as Python's str.isspace) as an RE2 character class.
_WS = r"[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _scrub(x: str) -> str:
    inner = f"regexp_replace({x}, '[\\t\\r\\n]', '', 'g')"
    return f"coalesce({_strip(inner)}, '')"


def _clean_header(h: str) -> str:
    s = _strip(f"regexp_replace({h}, '[\\x{{FEFF}}\\t\\r\\n]', '', 'g')")
    unquoted = (
        f"CASE WHEN length({s}) >= 2 AND starts_with({s}, chr(34)) AND ends_with({s}, chr(34)) "
        f"THEN substring({s}, 2, length({s}) - 2) ELSE {s} END"
    )
    return _strip(unquoted)


def _quote(v: str) -> str:
    return "'" + v.replace("'", "''") + "'"


def _list(values) -> str:
    return "[" + ", ".join(_quote(v) for v in values) + "]::VARCHAR[]"


def _case_platform(mapping: dict, default: str = "NULL") -> str:
    arms = " ".join(f"WHEN {_quote(p)} THEN {v}" for p, v in mapping.items())
    return f"CASE platform {arms} ELSE {default} END"


def _rename(h: str) -> str:
    per_platform = {}
    for platform, renames in HEADER_RENAMES.items():
        if renames:
            arms = " ".join(f"WHEN {_quote(a)} THEN {_quote(b)}" for a, b in renames.items())
            per_platform[platform] = f"CASE {h} {arms} ELSE {h} END"
    return _case_platform(per_platform, h)


def _bind(name: str, excluded=()) -> str:
    excl = f" AND canon[i] NOT IN ({', '.join(_quote(e) for e in excluded)})" if excluded else ""
    return (
        f"CASE WHEN list_contains(canon, {name}) THEN list_position(canon, {name}) "
        f"ELSE list_filter(range(1, len(canon) + 1), lambda i: contains(canon[i], {name}){excl})[1] END"
    )


def _order_day(t: str) -> str:
    dashed = f"replace({t}, '/', '-')"
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{8}}') THEN CAST(try_strptime({t}, '%Y%m%d') AS DATE) "
        f"WHEN regexp_full_match({t}, '[0-9]*[.]?[0-9]*') AND regexp_matches({t}, '[0-9]') "
        f"AND TRY_CAST({t} AS DECIMAL(38,18)) > 10000 AND TRY_CAST({t} AS DECIMAL(38,18)) <= 2958465 "
        f"THEN DATE '1899-12-30' + CAST(split_part({t}, '.', 1) AS INTEGER) "
        f"WHEN regexp_full_match({dashed}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}( [0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}})?)?') "
        f"THEN CAST(try_strptime(regexp_extract({dashed}, '^([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}})', 1), '%Y-%m-%d') AS DATE) "
        f"END"
    )


def _blank(x: str) -> str:
    return f"({x} IS NULL OR lower({_strip(x)}) IN ('', '-', 'nan'))"


_REQUIRED = _case_platform({p: _list(v) for p, v in REQUIRED_HEADERS.items()})
_NAMES = _case_platform({p: _quote(v) for p, v in PLATFORM_NAMES.items()})

_ROLES = {
    "order_id": ("req[1]", ()),
    "order_time": ("req[2]", ()),
    "pay_time": ("'支付完成时间'", ()),
    "ship_time": ("'发货时间'", ("承诺发货时间",)),
    "order_status": ("'订单状态'", ()),
    "refund_status": ("'售后状态'", ()),
    "product_name": ("'选购商品'", ()),
    "merchant_code": ("'商家编码'", ()),
}


def _sku(code: str, name: str) -> str:
    def hit(x: str) -> str:
        found = (
            f"CASE WHEN alias_rule THEN regexp_extract({x}, '(6050|6301|6051|6052)', 1) "
            f"ELSE regexp_extract({x}, '(6050|6301)', 1) END"
        )
        return f"nullif(CASE WHEN ({found}) IN ('6051', '6052') THEN '6050' ELSE ({found}) END, '')"

    return f"coalesce({hit(code)}, {hit(name)}, '未知')"


# Upload audit, time gate and batch choice, then the detail lines.
ORDER_DETAIL_CTES = f"""
up AS (
  SELECT upload_id, batch_id, measured_at,
         {_strip('platform')} AS platform,
         {_strip('shop_name')} AS shop_name,
         list_transform(header, lambda h: {_clean_header('h')}) AS headers
  FROM order_uploads
),
aud AS (
  SELECT *, {_REQUIRED} AS req FROM up
),
audit AS (
  SELECT *,
         req IS NOT NULL AS known,
         CASE WHEN req IS NULL THEN []::VARCHAR[]
              ELSE list_filter(req, lambda r: NOT list_contains(headers, r)) END AS missing
  FROM aud
),
acc AS (
  SELECT *,
         known AND len(missing) = 0 AS accepted,
         CASE WHEN known AND len(missing) = 0 THEN list_position(headers, req[2]) END AS time_pos,
         list_transform(headers, lambda h: {_rename('h')}) AS canon
  FROM audit
),
cnt AS (
  SELECT r.upload_id, count(*) AS n_rows,
         count(*) FILTER (WHERE {_strip("regexp_replace(r.cells[a.time_pos], '[\\t\\r\\n]', '', 'g')")} <> '') AS n_non_blank
  FROM order_export_rows r JOIN acc a ON r.upload_id = a.upload_id AND a.accepted
  GROUP BY r.upload_id
),
gate AS (
  SELECT a.*, coalesce(c.n_rows, 0) AS n_rows, coalesce(c.n_non_blank, 0) AS n_non_blank
  FROM acc a LEFT JOIN cnt c USING (upload_id)
),
usable AS (SELECT * FROM gate WHERE accepted AND n_non_blank > 0),
chosen AS (
  SELECT u.* FROM usable u
  WHERE u.upload_id = (SELECT min(v.upload_id) FROM usable v WHERE v.batch_id = u.batch_id)
),
bound AS (
  SELECT batch_id, upload_id, measured_at, platform, shop_name,
         {_NAMES} AS platform_name,
         platform = 'douyin' AND shop_name = 'MIMO' AS alias_rule,
         {", ".join(f"{_bind(n, ex)} AS p_{role}" for role, (n, ex) in _ROLES.items())}
  FROM chosen
),
cells AS (
  SELECT b.batch_id, r.row_no, r.upload_id, b.platform_name AS platform, b.shop_name, b.alias_rule,
         b.measured_at AS update_at,
         {", ".join(f"CASE WHEN p_{role} IS NULL THEN '-' ELSE {_scrub(f'r.cells[p_{role}]')} END AS {role}" for role in _ROLES)}
  FROM order_export_rows r JOIN bound b USING (upload_id)
),
detail AS (
  SELECT batch_id, row_no, upload_id, order_id, platform, shop_name,
         {_sku('merchant_code', 'product_name')} AS sku_code,
         order_status, refund_status, pay_time, ship_time,
         order_time AS order_date_raw,
         {_order_day('order_time')} AS order_date,
         update_at
  FROM cells
),
reportable AS (
  SELECT * FROM detail WHERE sku_code IN ('6050', '6301') AND order_date IS NOT NULL
),
flags AS (
  SELECT *,
         NOT {_blank('pay_time')} AS paid,
         NOT {_blank('ship_time')} AS shipped,
         coalesce(refund_status, '') AS st
  FROM reportable
),
classes AS (
  SELECT batch_id, row_no, order_id, platform, shop_name, sku_code, order_date, update_at,
         paid AS is_paid,
         paid AND NOT shipped AS is_unshipped,
         paid AND NOT shipped AND st IN ({", ".join(_quote(s) for s in REFUNDING)}) AS is_pre_refund,
         paid AND shipped AND st NOT IN ({", ".join(_quote(s) for s in NO_CLAIM)}) AS is_post_refund,
         paid AND st IN ({", ".join(_quote(s) for s in NO_CLAIM)}) AND contains(coalesce(order_status, ''), '已完成') AS is_completed,
         paid AND st IN ({", ".join(_quote(s) for s in NO_CLAIM)})
              AND (contains(coalesce(order_status, ''), '已发货') OR contains(coalesce(order_status, ''), '待发货')) AS is_uncompleted
  FROM flags
),
counts AS (
  SELECT batch_id, update_at AS stat_date, platform, shop_name, sku_code, order_date,
         CAST(count(*) FILTER (WHERE is_paid) AS BIGINT) AS paid_count,
         CAST(count(*) FILTER (WHERE is_pre_refund) AS BIGINT) AS pre_refund,
         CAST(count(*) FILTER (WHERE is_post_refund) AS BIGINT) AS post_refund,
         CAST(count(*) FILTER (WHERE is_completed) AS BIGINT) AS completed,
         CAST(count(*) FILTER (WHERE is_uncompleted) AS BIGINT) AS uncompleted
  FROM classes
  GROUP BY ALL
),
snapshots AS (
  SELECT batch_id, stat_date, platform, shop_name, sku_code, order_date,
         paid_count, pre_refund, paid_count - pre_refund AS shipped_vol, post_refund, completed, uncompleted,
         CASE WHEN paid_count > 0 THEN pre_refund / paid_count::DOUBLE END AS pre_refund_rate,
         CASE WHEN paid_count > 0 THEN post_refund / paid_count::DOUBLE END AS post_refund_rate,
         CASE WHEN paid_count > 0 THEN pre_refund / paid_count::DOUBLE + post_refund / paid_count::DOUBLE END AS refund_rate
  FROM counts
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY platform, shop_name, sku_code, order_date
                                 ORDER BY stat_date DESC, batch_id DESC) AS rn
    FROM snapshots) WHERE rn = 1
),
report AS (
  SELECT platform, shop_name, sku_code, order_date, batch_id,
         paid_count, shipped_vol, pre_refund, post_refund, completed, uncompleted,
         printf('%.2f', coalesce(pre_refund_rate, 0) * 100)::DOUBLE + 0.0 AS pre_pct,
         printf('%.2f', coalesce(post_refund_rate, 0) * 100)::DOUBLE + 0.0 AS post_pct,
         printf('%.2f', coalesce(refund_rate, 0) * 100)::DOUBLE + 0.0 AS total_pct,
         stat_date AS update_time
  FROM latest
),
weeks AS (
  SELECT *, date_trunc('week', order_date)::DATE AS wk,
         sum(paid_count) OVER w AS w_paid, sum(uncompleted) OVER w AS w_unc
  FROM report
  WINDOW w AS (PARTITION BY platform, shop_name, sku_code, date_trunc('week', order_date))
),
folded AS (
  SELECT platform, shop_name, sku_code,
         min(order_date) AS period_start, max(order_date) AS period_end,
         CAST(sum(paid_count) AS BIGINT) AS paid_count, CAST(sum(shipped_vol) AS BIGINT) AS shipped_vol,
         CAST(sum(pre_refund) AS BIGINT) AS pre_refund, CAST(sum(post_refund) AS BIGINT) AS post_refund,
         CAST(sum(completed) AS BIGINT) AS completed, CAST(sum(uncompleted) AS BIGINT) AS uncompleted,
         arg_max(update_time, order_date) AS update_time
  FROM weeks WHERE w_paid > 0 AND w_unc / w_paid::DOUBLE < 0.01
  GROUP BY platform, shop_name, sku_code, wk
),
converged AS (
  SELECT platform, shop_name, sku_code, period_start, period_end,
         CASE WHEN period_start = period_end THEN strftime(period_start, '%Y-%m-%d')
              ELSE strftime(period_start, '%Y-%m-%d') || ' 至 ' || strftime(period_end, '%Y-%m-%d') END AS period_label,
         paid_count, shipped_vol, pre_refund, post_refund, completed, uncompleted,
         printf('%.2f', pre_refund / paid_count::DOUBLE * 100)::DOUBLE + 0.0 AS pre_pct,
         printf('%.2f', post_refund / paid_count::DOUBLE * 100)::DOUBLE + 0.0 AS post_pct,
         printf('%.2f', (pre_refund + post_refund) / paid_count::DOUBLE * 100)::DOUBLE + 0.0 AS total_pct,
         update_time, true AS is_converged
  FROM folded
  UNION ALL
  SELECT platform, shop_name, sku_code, order_date, order_date, strftime(order_date, '%Y-%m-%d'),
         paid_count, shipped_vol, pre_refund, post_refund, completed, uncompleted,
         pre_pct, post_pct, total_pct, update_time, false
  FROM weeks WHERE NOT (coalesce(w_paid, 0) > 0 AND w_unc / w_paid::DOUBLE < 0.01)
)
"""

VALIDATE_EXPORTS_SQL = f"""WITH {ORDER_DETAIL_CTES}
SELECT upload_id, batch_id, platform, headers, missing,
       known AND len(missing) = 0 AS accepted,
       CASE WHEN NOT known THEN 'unknown_platform' WHEN len(missing) > 0 THEN 'missing_columns' END AS reason
FROM audit"""

CHECK_TIME_COLUMN_SQL = f"""WITH {ORDER_DETAIL_CTES}
SELECT upload_id, CAST(n_rows AS BIGINT) AS rows, CAST(n_non_blank AS BIGINT) AS non_blank, n_non_blank > 0 AS accepted
FROM gate WHERE accepted"""

CONFORM_ORDERS_SQL = f"WITH {ORDER_DETAIL_CTES} SELECT * FROM detail"

DAILY_METRICS_SQL = f"WITH {ORDER_DETAIL_CTES} SELECT * FROM snapshots"

LATEST_SNAPSHOTS_SQL = f"WITH {ORDER_DETAIL_CTES} SELECT * FROM latest"

SNAPSHOT_REPORT_SQL = f"WITH {ORDER_DETAIL_CTES} SELECT * FROM report"

GLOBAL_REFUND_REPORT_SQL = f"WITH {ORDER_DETAIL_CTES} SELECT * FROM converged"
