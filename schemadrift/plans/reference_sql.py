"""Reference SQL (DuckDB dialect) stating what many of the queries return.

Each statement runs over the input tables registered as views under their
own names (``registry_pages``, ``catalog_columns``, ``table_requests``,
``deliveries``). Tests run the Spark queries and these statements on small
folders and compare the rows. The statements favour plain, obviously
correct formulations (global windows, recursive CTEs) over scalable ones.
"""

from __future__ import annotations

from schemadrift.functions.keys import TYPE_RULES, WHITESPACE

# The white-space set of the name keys, as a DuckDB string expression.
WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"


def name_key_sql(x: str) -> str:
    """Strip and upper-case; DuckDB upper-cases 'ß' to 'ẞ', Spark to 'SS'."""
    return f"upper(replace(trim({x}, {WS}), 'ß', 'SS'))"


def type_key_sql(x: str, rules=TYPE_RULES) -> str:
    t = f"replace(upper(trim({x}, {WS})), ' ', '')"
    whens = " ".join(f"WHEN starts_with({t}, '{p}') THEN '{v}'" for p, v in rules)
    return f"(CASE WHEN {x} IS NULL THEN '' {whens} ELSE {t} END)"


def type_rule_sql(x: str, rules=TYPE_RULES) -> str:
    t = f"replace(upper(trim({x}, {WS})), ' ', '')"
    whens = " ".join(f"WHEN starts_with({t}, '{p}') THEN '{p}'" for p, _ in rules)
    return f"(CASE WHEN {x} IS NULL THEN NULL {whens} ELSE NULL END)"


def _placeholder(i: int) -> str:
    k = f"'$.placeholder_{i}'"
    return (
        f"CASE json_type(item, {k}) WHEN 'VARCHAR' THEN json_extract_string(item, {k}) "
        f"WHEN 'NULL' THEN NULL ELSE CAST(json_extract(item, {k}) AS VARCHAR) END AS placeholder_{i}"
    )


# Pages, page problems, items with their problems, valid registry items.
REGISTRY_CTES = f"""
pages AS (SELECT page_no, any_value(body) AS body, any_value(request_token) AS request_token
          FROM registry_pages GROUP BY page_no),
docs0 AS (SELECT page_no, request_token, CASE WHEN json_valid(body) THEN body END AS body FROM pages),
docs AS (SELECT page_no, body, request_token, coalesce(json_type(body), '') = 'OBJECT' AS is_object FROM docs0),
page_problems AS (
  SELECT page_no,
         CASE WHEN NOT is_object THEN 'PAGE_NOT_JSON'
              WHEN json_type(body, '$.items') IS NOT NULL AND json_type(body, '$.items') <> 'ARRAY'
              THEN 'ITEMS_NOT_ARRAY' END AS problem
  FROM docs),
arr AS (
  SELECT d.page_no, from_json(json_extract(d.body, '$.items'), '["JSON"]') AS l
  FROM docs d JOIN page_problems p USING (page_no)
  WHERE p.problem IS NULL AND json_type(d.body, '$.items') = 'ARRAY'),
elems0 AS (SELECT page_no, generate_subscripts(l, 1) - 1 AS item_pos, unnest(l) AS item FROM arr),
elems AS (
  SELECT page_no, item_pos, item,
    CASE
      WHEN coalesce(json_type(item), 'NULL') <> 'OBJECT' THEN 'NOT_OBJECT'
      WHEN json_type(item, '$.table_id') IS NULL OR json_type(item, '$.table_name') IS NULL
        OR json_type(item, '$.column_name') IS NULL OR json_type(item, '$.column_type') IS NULL THEN 'MISSING_KEY'
      WHEN json_type(item, '$.table_name') <> 'VARCHAR' OR json_type(item, '$.column_name') <> 'VARCHAR'
        THEN 'NULL_NAME'
      WHEN json_type(item, '$.table_id') NOT IN ('BIGINT', 'UBIGINT', 'NULL') THEN 'BAD_TABLE_ID'
      WHEN json_type(item, '$.column_type') NOT IN ('VARCHAR', 'NULL') THEN 'BAD_COLUMN_TYPE'
    END AS problem
  FROM elems0),
registry_items AS (
  SELECT page_no, CAST(item_pos AS INTEGER) AS item_pos,
         CAST(json_extract(item, '$.table_id') AS BIGINT) AS table_id,
         json_extract_string(item, '$.table_name') AS table_name,
         json_extract_string(item, '$.column_name') AS column_name,
         json_extract_string(item, '$.column_type') AS column_type,
         {", ".join(_placeholder(i) for i in range(1, 6))}
  FROM elems WHERE problem IS NULL),
keyed AS (
  SELECT *, {name_key_sql("table_name")} AS table_key, {name_key_sql("column_name")} AS column_key,
         {type_key_sql("column_type")} AS type_key
  FROM registry_items),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY table_key ORDER BY page_no, item_pos) AS rn FROM keyed)
  WHERE rn = 1)
"""

# Distinct catalog rows of one database with their keys.
CATALOG_CTES = f"""
cat_all AS (SELECT DISTINCT db_name, table_name, ordinal, column_name, column_type FROM catalog_columns),
cat AS (
  SELECT *, {name_key_sql("table_name")} AS table_key,
         CASE WHEN ordinal IS NOT NULL THEN {name_key_sql("column_name")} END AS column_key,
         CASE WHEN ordinal IS NOT NULL THEN {type_key_sql("column_type")} END AS type_key
  FROM cat_all WHERE upper(db_name) = 'EDW_CORE')
"""

# Per-table outcome of the comparison.
STATUS_CTES = """
reg_tables AS (SELECT table_key, count(*) AS n_items FROM keyed GROUP BY table_key),
cat_tables AS (SELECT table_key, count(ordinal) AS n_cat FROM cat GROUP BY table_key),
rp AS (SELECT table_key, column_key, type_key, count(*) AS n FROM keyed GROUP BY ALL),
cp AS (SELECT table_key, column_key, type_key, count(*) AS n FROM cat WHERE ordinal IS NOT NULL GROUP BY ALL),
pairs AS (
  SELECT coalesce(rp.table_key, cp.table_key) AS table_key, coalesce(rp.column_key, cp.column_key) AS column_key,
         coalesce(rp.type_key, cp.type_key) AS type_key, coalesce(rp.n, 0) AS n_registry, coalesce(cp.n, 0) AS n_catalog
  FROM rp FULL JOIN cp
    ON rp.table_key = cp.table_key AND rp.column_key = cp.column_key AND rp.type_key = cp.type_key),
diff AS (SELECT DISTINCT table_key FROM pairs WHERE n_registry <> n_catalog),
status AS (
  SELECT r.table_key, r.n_items, c.n_cat,
         CASE WHEN c.table_key IS NULL THEN 'MISSING' WHEN d.table_key IS NOT NULL THEN 'DRIFT' ELSE 'MATCH' END
           AS status
  FROM reg_tables r LEFT JOIN cat_tables c ON r.table_key = c.table_key
  LEFT JOIN diff d ON r.table_key = d.table_key)
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes)


REGISTRY_DECODE = _with(REGISTRY_CTES) + "\nSELECT * FROM registry_items"

REGISTRY_VALIDATE = _with(REGISTRY_CTES) + """
SELECT page_no, CAST(NULL AS INTEGER) AS item_pos, problem FROM page_problems WHERE problem IS NOT NULL
UNION ALL
SELECT page_no, CAST(item_pos AS INTEGER) AS item_pos, problem FROM elems WHERE problem IS NOT NULL
"""

REGISTRY_NORMALIZED = _with(REGISTRY_CTES) + "\nSELECT page_no, item_pos, table_key, column_key, type_key FROM keyed"

TABLE_TEMPLATE = _with(REGISTRY_CTES) + """
SELECT table_key, table_id, placeholder_1, placeholder_2, placeholder_3, placeholder_4, placeholder_5 FROM firsts
"""

TABLE_WORKLIST = _with(REGISTRY_CTES) + """
SELECT table_key, table_name AS lookup_name, page_no AS first_page_no, item_pos AS first_item_pos FROM firsts
"""

REGISTRY_DUPLICATE_COLUMNS = _with(REGISTRY_CTES) + """
SELECT table_key, column_key, count(*) AS n_items, count(DISTINCT type_key) AS n_types
FROM keyed GROUP BY table_key, column_key HAVING count(*) > 1
"""

REGISTRY_NAME_CONFLICTS = _with(REGISTRY_CTES) + """
SELECT table_key,
       coalesce(list_sort(list_distinct(list(table_id) FILTER (WHERE table_id IS NOT NULL))), []) AS ids,
       list_sort(list_distinct(list(table_name))) AS spellings
FROM keyed GROUP BY table_key
HAVING count(DISTINCT table_id) > 1 OR count(DISTINCT table_name) > 1
"""

LATE_REGISTRY_ITEMS = _with(REGISTRY_CTES) + """,
ranked AS (
  SELECT page_no, item_pos, table_key,
         row_number() OVER (ORDER BY page_no, item_pos) - 1 AS g,
         row_number() OVER (PARTITION BY table_key ORDER BY page_no, item_pos) - 1 AS t
  FROM keyed),
gaps AS (SELECT *, g - min(g) OVER (PARTITION BY table_key) - t AS gap FROM ranked)
SELECT page_no, item_pos, table_key, gap FROM gaps WHERE gap > 0
"""

TYPE_MAPPING_AUDIT = _with(REGISTRY_CTES) + f"""
SELECT column_type, {type_key_sql("column_type")} AS type_key, {type_rule_sql("column_type")} AS rule,
       count(*) AS n_items, count(DISTINCT table_key) AS n_tables
FROM keyed GROUP BY column_type
"""

TABLE_KEY = _with(REGISTRY_CTES) + f"""
SELECT table_name, {name_key_sql("table_name")} AS table_key FROM (
  SELECT table_name FROM registry_items UNION SELECT table_name FROM catalog_columns)
"""

COLUMN_KEY = _with(REGISTRY_CTES) + f"""
SELECT column_name, {name_key_sql("column_name")} AS column_key FROM (
  SELECT column_name FROM registry_items
  UNION SELECT column_name FROM catalog_columns WHERE column_name IS NOT NULL)
"""

TYPE_KEY = _with(REGISTRY_CTES) + f"""
SELECT column_type, {type_key_sql("column_type")} AS type_key FROM (
  SELECT column_type FROM registry_items
  UNION SELECT column_type FROM catalog_columns WHERE column_type IS NOT NULL)
"""

TABLE_STATUS = _with(REGISTRY_CTES, CATALOG_CTES, STATUS_CTES) + """
SELECT table_key, status, n_items AS n_registry_columns, n_cat AS n_catalog_columns FROM status
"""

TABLES_MISSING = _with(REGISTRY_CTES, CATALOG_CTES, STATUS_CTES) + """
SELECT s.table_key, f.page_no AS first_page_no, f.item_pos AS first_item_pos
FROM status s JOIN firsts f USING (table_key) WHERE s.status = 'MISSING'
"""

TABLES_DRIFTED = _with(REGISTRY_CTES, CATALOG_CTES, STATUS_CTES) + """
SELECT table_key, n_items AS n_registry_columns, coalesce(n_cat, 0) AS n_catalog_columns
FROM status WHERE status = 'DRIFT'
"""

RECONCILE_STRICT = _with(REGISTRY_CTES, CATALOG_CTES, STATUS_CTES) + """
SELECT s.table_key, f.table_name AS lookup_name
FROM status s JOIN firsts f USING (table_key) WHERE s.status = 'MISSING'
"""

DRIFT_COLUMN_DIFF = _with(REGISTRY_CTES, CATALOG_CTES, STATUS_CTES) + """
SELECT p.table_key, p.column_key, p.type_key, p.n_registry, p.n_catalog
FROM pairs p JOIN status s ON p.table_key = s.table_key
WHERE s.status = 'DRIFT' AND p.n_registry <> p.n_catalog
"""

DRIFT_COLUMN_CHANGES = _with(REGISTRY_CTES, CATALOG_CTES, STATUS_CTES) + """,
per_column AS (
  SELECT p.table_key, p.column_key, sum(p.n_registry) AS n_registry, sum(p.n_catalog) AS n_catalog,
         list_sort(coalesce(list(DISTINCT p.type_key) FILTER (WHERE p.n_registry > 0), [])) AS registry_types,
         list_sort(coalesce(list(DISTINCT p.type_key) FILTER (WHERE p.n_catalog > 0), [])) AS catalog_types,
         bool_or(p.n_registry <> p.n_catalog) AS differs
  FROM pairs p JOIN status s ON p.table_key = s.table_key
  WHERE s.status = 'DRIFT'
  GROUP BY p.table_key, p.column_key)
SELECT table_key, column_key,
       CASE WHEN n_catalog = 0 THEN 'MISSING_IN_CATALOG' WHEN n_registry = 0 THEN 'EXTRA_IN_CATALOG'
            WHEN registry_types <> catalog_types THEN 'TYPE_CHANGED' ELSE 'COUNT_CHANGED' END AS change,
       registry_types, catalog_types, CAST(n_registry AS BIGINT) AS n_registry, CAST(n_catalog AS BIGINT) AS n_catalog
FROM per_column WHERE differs
"""

TYPE_PAIR_COUNTS = _with(REGISTRY_CTES, CATALOG_CTES) + """
SELECT k.type_key AS registry_type, c.type_key AS catalog_type, count(*) AS n_pairs,
       count(DISTINCT k.table_key) AS n_tables, k.type_key = c.type_key AS same
FROM keyed k JOIN cat c ON k.table_key = c.table_key AND k.column_key = c.column_key
WHERE c.ordinal IS NOT NULL
GROUP BY k.type_key, c.type_key
"""

SNAPSHOT_COLUMNS = _with(REGISTRY_CTES, CATALOG_CTES, STATUS_CTES) + """,
failing AS (
  SELECT s.table_key, s.status, f.table_id AS t_id, f.placeholder_1 AS t1, f.placeholder_2 AS t2,
         f.placeholder_3 AS t3, f.placeholder_4 AS t4, f.placeholder_5 AS t5,
         row_number() OVER (ORDER BY f.page_no, f.item_pos) - 1 AS snapshot_no
  FROM status s JOIN firsts f USING (table_key) WHERE s.status <> 'MATCH'),
missing_cols AS (
  SELECT x.snapshot_no, 'TABLE_MISSING_IN_HIVE' AS reason,
         CAST(row_number() OVER (PARTITION BY k.table_key ORDER BY k.page_no, k.item_pos) - 1 AS INTEGER) AS position,
         k.table_id, k.table_name, k.column_name, k.column_type,
         k.placeholder_1, k.placeholder_2, k.placeholder_3, k.placeholder_4, k.placeholder_5
  FROM failing x JOIN keyed k USING (table_key) WHERE x.status = 'MISSING'),
drift_cols AS (
  SELECT x.snapshot_no, 'SCHEMA_DIFFERENCE' AS reason,
         CAST(row_number() OVER (PARTITION BY x.table_key ORDER BY c.ordinal, c.table_name, c.column_name) - 1
              AS INTEGER) AS position,
         x.t_id AS table_id, x.table_key AS table_name, c.column_name, c.column_type, x.t1, x.t2, x.t3, x.t4, x.t5
  FROM failing x JOIN cat c ON x.table_key = c.table_key AND c.ordinal IS NOT NULL WHERE x.status = 'DRIFT'),
empty_drift AS (
  SELECT x.snapshot_no, 'SCHEMA_DIFFERENCE' AS reason, CAST(NULL AS INTEGER) AS position,
         CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR),
         CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR)
  FROM failing x WHERE x.status = 'DRIFT'
    AND NOT EXISTS (SELECT 1 FROM cat c WHERE c.table_key = x.table_key AND c.ordinal IS NOT NULL))
SELECT * FROM missing_cols UNION ALL SELECT * FROM drift_cols UNION ALL SELECT * FROM empty_drift
"""

RUN_SUMMARY = _with(REGISTRY_CTES, CATALOG_CTES, STATUS_CTES) + """
SELECT (SELECT count(*) FROM keyed) AS n_registry_columns,
       (SELECT count(*) FROM status) AS n_registry_tables,
       (SELECT count(*) FROM status WHERE status <> 'MATCH') AS n_snapshots,
       (SELECT count(*) FROM status WHERE status = 'MISSING') AS n_missing,
       (SELECT count(*) FROM status WHERE status = 'DRIFT') AS n_drifted,
       (SELECT count(*) FROM page_problems WHERE problem IS NOT NULL)
         + (SELECT count(*) FROM elems WHERE problem IS NOT NULL) AS n_rejected,
       CAST(ceil((SELECT count(*) FROM status WHERE status <> 'MATCH') / 500.0) AS BIGINT) AS n_batches
"""

CATALOG_NORMALIZED = f"""
SELECT db_name, table_name, ordinal, {name_key_sql("table_name")} AS table_key,
       CASE WHEN ordinal IS NOT NULL THEN {name_key_sql("column_name")} END AS column_key,
       CASE WHEN ordinal IS NOT NULL THEN {type_key_sql("column_type")} END AS type_key
FROM (SELECT DISTINCT db_name, table_name, ordinal, column_name, column_type FROM catalog_columns)
"""

CATALOG_DUPLICATE_ROWS = """
SELECT db_name, table_name, ordinal, count(*) AS n_copies FROM catalog_columns
GROUP BY db_name, table_name, ordinal, column_name, column_type, nullable, is_partition, comment, listed_at
HAVING count(*) > 1
"""

CATALOG_TABLE_COLUMNS = _with(CATALOG_CTES) + f"""
SELECT ' CUST_FEATURE_WIDE ' AS table_name, ordinal, column_name, column_type FROM cat
WHERE table_key = {name_key_sql("' CUST_FEATURE_WIDE '")} AND ordinal IS NOT NULL
"""

CATALOG_IN_SCOPE = _with(REGISTRY_CTES, CATALOG_CTES) + """
SELECT DISTINCT db_name, table_name, table_key FROM cat WHERE table_key IN (SELECT table_key FROM keyed)
"""

CATALOG_DATABASE_COLUMNS = _with(REGISTRY_CTES, CATALOG_CTES) + """
SELECT table_key, ordinal, column_name, column_type FROM cat WHERE table_key IN (SELECT table_key FROM keyed)
"""

CATALOG_UNREGISTERED = _with(REGISTRY_CTES, CATALOG_CTES) + """
SELECT table_name, count(ordinal) AS n_columns FROM cat
WHERE table_key NOT IN (SELECT table_key FROM keyed) GROUP BY table_name
"""

DATABASE_PAIR_DRIFT = f"""
WITH rows AS (
  SELECT lower(db_name) AS db, {name_key_sql("table_name")} AS table_key, ordinal,
         {name_key_sql("column_name")} AS column_key, {type_key_sql("column_type")} AS type_key
  FROM (SELECT DISTINCT db_name, table_name, ordinal, column_name, column_type FROM catalog_columns)
  WHERE upper(db_name) IN ('EDW_STAGE', 'EDW_CORE')),
sizes AS (SELECT db, table_key, count(ordinal) AS n FROM rows GROUP BY db, table_key),
pairs AS (SELECT db, table_key, column_key, type_key, count(*) AS n FROM rows WHERE ordinal IS NOT NULL GROUP BY ALL),
l AS (SELECT * FROM pairs WHERE db = 'edw_stage'),
r AS (SELECT * FROM pairs WHERE db = 'edw_core'),
diff AS (
  SELECT DISTINCT coalesce(l.table_key, r.table_key) AS table_key FROM l FULL JOIN r
    ON l.table_key = r.table_key AND l.column_key = r.column_key AND l.type_key = r.type_key
  WHERE coalesce(l.n, 0) <> coalesce(r.n, 0))
SELECT a.table_key, a.n AS n_left, b.n AS n_right, d.table_key IS NULL AS same
FROM sizes a JOIN sizes b ON a.table_key = b.table_key AND a.db = 'edw_stage' AND b.db = 'edw_core'
LEFT JOIN diff d ON a.table_key = d.table_key
"""

REGISTRY_TABLE_LOCATIONS = _with(REGISTRY_CTES) + f""",
located AS (SELECT DISTINCT lower(db_name) AS db, {name_key_sql("table_name")} AS table_key FROM catalog_columns)
SELECT k.table_key, coalesce(list_sort(list(l.db) FILTER (WHERE l.db IS NOT NULL)), []) AS databases,
       count(l.db) AS n_databases
FROM (SELECT DISTINCT table_key FROM keyed) k LEFT JOIN located l USING (table_key)
GROUP BY k.table_key
"""

QUALIFIED_CTES = f"""
req AS (
  SELECT request_id, qualified_name, string_split(trim(qualified_name, {WS}), '.') AS parts FROM table_requests),
split AS (
  SELECT request_id, qualified_name,
         coalesce(qualified_name IS NOT NULL AND len(parts) = 2
                  AND length(trim(parts[1], {WS})) > 0 AND length(trim(parts[2], {WS})) > 0, false) AS is_valid,
         trim(parts[1], {WS}) AS d, trim(parts[2], {WS}) AS t
  FROM req),
qk AS (SELECT request_id, {name_key_sql("d || '.' || t")} AS qualified_key FROM split WHERE is_valid),
catq AS (
  SELECT DISTINCT {name_key_sql("trim(db_name, " + WS + ") || '.' || trim(table_name, " + WS + ")")} AS qualified_key,
         ordinal, column_name, column_type
  FROM (SELECT DISTINCT db_name, table_name, ordinal, column_name, column_type FROM catalog_columns))
"""

QUALIFIED_NAME_SPLIT = _with(QUALIFIED_CTES) + """
SELECT request_id, CASE WHEN is_valid THEN d END AS db_part, CASE WHEN is_valid THEN t END AS table_part, is_valid
FROM split
"""

QUALIFIED_KEY = _with(QUALIFIED_CTES) + "\nSELECT request_id, qualified_key FROM qk"

REQUEST_REJECTS = _with(QUALIFIED_CTES) + """
SELECT s.request_id, s.qualified_name, CASE WHEN NOT s.is_valid THEN 'INVALID_NAME' ELSE 'NOT_FOUND' END AS problem
FROM split s LEFT JOIN qk USING (request_id)
WHERE NOT s.is_valid OR qk.qualified_key NOT IN (SELECT qualified_key FROM catq)
"""

INVENTORY_JOB = _with(QUALIFIED_CTES) + """
SELECT qualified_key, ordinal, column_name, column_type FROM catq
WHERE qualified_key IN (SELECT qualified_key FROM qk)
"""

CATALOG_COLUMN_COUNTS = _with(QUALIFIED_CTES) + """
SELECT qualified_key, count(ordinal) AS n_columns FROM catq
WHERE qualified_key IN (SELECT qualified_key FROM qk) GROUP BY qualified_key
"""

PUBLISH_STATUS = """
SELECT run_id, batch_no, count(*) AS attempts, bool_or(http_status BETWEEN 200 AND 299) AS delivered,
       arg_max(http_status, attempt) AS last_status, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM deliveries GROUP BY run_id, batch_no
"""

REGISTRY_PAGE_CHAIN = _with(REGISTRY_CTES) + """,
links AS (
  SELECT page_no, request_token,
         nullif(CASE WHEN is_object THEN json_extract_string(body, '$.nextPageToken') END, '') AS token
  FROM docs),
jump AS (
  SELECT l.page_no AS node, (SELECT min(m.page_no) FROM links m WHERE m.request_token = l.token) AS next_page
  FROM links l),
chain AS (
  WITH RECURSIVE walk(page_no, pos, seen) AS (
    SELECT page_no, 0, [page_no] FROM (SELECT min(page_no) AS page_no FROM links WHERE request_token IS NULL)
    WHERE page_no IS NOT NULL
    UNION ALL
    SELECT j.next_page, w.pos + 1, list_append(w.seen, j.next_page)
    FROM walk w JOIN jump j ON j.node = w.page_no
    WHERE j.next_page IS NOT NULL AND NOT list_contains(w.seen, j.next_page))
  SELECT page_no, pos FROM walk)
SELECT page_no, CAST(pos AS BIGINT) AS chain_pos FROM chain
"""

REGISTRY_PAGE_CHECK = _with(REGISTRY_CTES) + """,
links AS (
  SELECT page_no, request_token, is_object,
         CASE WHEN is_object THEN json_extract_string(body, '$.nextPageToken') END AS token,
         lag(CASE WHEN is_object THEN json_extract_string(body, '$.nextPageToken') END)
           OVER (ORDER BY page_no) AS prev_token,
         row_number() OVER (ORDER BY page_no) - 1 AS rank,
         count(*) OVER () - 1 AS last_rank
  FROM docs),
end_page AS (SELECT min(page_no) AS e FROM links WHERE is_object AND coalesce(token, '') = ''),
repeated AS (SELECT request_token FROM links WHERE request_token IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
SELECT page_no, 'FIRST_HAS_TOKEN' AS problem FROM links WHERE rank = 0 AND request_token IS NOT NULL
UNION ALL
SELECT page_no, 'BROKEN_LINK' FROM links
WHERE rank > 0 AND (request_token IS NULL OR prev_token IS NULL OR request_token <> prev_token)
UNION ALL
SELECT page_no, 'REPEATED_TOKEN' FROM links WHERE request_token IN (SELECT request_token FROM repeated)
UNION ALL
SELECT page_no, 'TRAILING_PAGE' FROM links, end_page WHERE page_no > e
UNION ALL
SELECT page_no, 'LAST_HAS_TOKEN' FROM links WHERE rank = last_rank AND coalesce(token, '') <> ''
"""


CATALOG_COLUMN_TYPE_CONFLICTS = f"""
WITH cols AS (
  SELECT DISTINCT lower(db_name) AS db, {name_key_sql("table_name")} AS table_key,
         {name_key_sql("column_name")} AS column_key, {type_key_sql("column_type")} AS type_key
  FROM catalog_columns WHERE ordinal IS NOT NULL AND column_name IS NOT NULL),
per_column AS (
  SELECT table_key, column_key, count(DISTINCT db) AS n_databases, count(DISTINCT type_key) AS n_types
  FROM cols GROUP BY table_key, column_key),
per_type AS (
  SELECT table_key, column_key, type_key, list_sort(list(db)) AS databases
  FROM cols GROUP BY table_key, column_key, type_key)
SELECT c.table_key, c.column_key, c.n_databases, c.n_types,
       list_sort(list({{'type_key': t.type_key, 'databases': t.databases}})) AS types
FROM per_column c JOIN per_type t USING (table_key, column_key)
WHERE c.n_types > 1 AND c.n_databases > 1
GROUP BY c.table_key, c.column_key, c.n_databases, c.n_types
"""

CATALOG_COLUMN_BLOCKS = f"""
WITH held AS (
  SELECT DISTINCT {name_key_sql("column_name")} AS column_key, lower(db_name) AS db, {name_key_sql("table_name")} AS table_key
  FROM catalog_columns WHERE ordinal IS NOT NULL AND column_name IS NOT NULL),
sets AS (
  SELECT column_key, list_sort(list({{'db': db, 'table_key': table_key}})) AS tables FROM held GROUP BY column_key)
SELECT list_sort(list(column_key)) AS columns, count(*) AS n_columns, len(tables) AS n_tables
FROM sets WHERE len(tables) > 1 GROUP BY tables HAVING count(*) > 1
"""

UNDELIVERED_SNAPSHOTS = _with(REGISTRY_CTES, CATALOG_CTES, STATUS_CTES) + """,
failing AS (
  SELECT s.table_key, s.status, row_number() OVER (ORDER BY f.page_no, f.item_pos) - 1 AS snapshot_no
  FROM status s JOIN firsts f USING (table_key) WHERE s.status <> 'MATCH'),
latest AS (SELECT max(run_id) AS run_id FROM deliveries),
log AS (
  SELECT d.batch_no, count(*) AS attempts, bool_or(d.http_status BETWEEN 200 AND 299) AS ok,
         arg_max(d.http_status, d.attempt) AS last_status
  FROM deliveries d JOIN latest l ON d.run_id = l.run_id GROUP BY d.batch_no)
SELECT l.run_id, x.snapshot_no // 500 AS batch_no, x.snapshot_no, x.table_key AS table_name,
       CASE WHEN x.status = 'MISSING' THEN 'TABLE_MISSING_IN_HIVE' ELSE 'SCHEMA_DIFFERENCE' END AS reason,
       coalesce(g.attempts, 0) AS attempts, g.last_status
FROM failing x CROSS JOIN latest l LEFT JOIN log g ON g.batch_no = x.snapshot_no // 500
WHERE NOT coalesce(g.ok, false)
"""


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB statement."""
    return {
        "registry_decode": REGISTRY_DECODE,
        "registry_validate": REGISTRY_VALIDATE,
        "registry_normalized": REGISTRY_NORMALIZED,
        "table_template": TABLE_TEMPLATE,
        "table_worklist": TABLE_WORKLIST,
        "registry_duplicate_columns": REGISTRY_DUPLICATE_COLUMNS,
        "registry_name_conflicts": REGISTRY_NAME_CONFLICTS,
        "late_registry_items": LATE_REGISTRY_ITEMS,
        "type_mapping_audit": TYPE_MAPPING_AUDIT,
        "table_key": TABLE_KEY,
        "column_key": COLUMN_KEY,
        "type_key": TYPE_KEY,
        "table_status": TABLE_STATUS,
        "tables_missing": TABLES_MISSING,
        "tables_drifted": TABLES_DRIFTED,
        "drift_column_diff": DRIFT_COLUMN_DIFF,
        "drift_column_changes": DRIFT_COLUMN_CHANGES,
        "type_pair_counts": TYPE_PAIR_COUNTS,
        "snapshot_columns": SNAPSHOT_COLUMNS,
        "catalog_normalized": CATALOG_NORMALIZED,
        "catalog_duplicate_rows": CATALOG_DUPLICATE_ROWS,
        "catalog_table_columns": CATALOG_TABLE_COLUMNS,
        "catalog_in_scope": CATALOG_IN_SCOPE,
        "catalog_database_columns": CATALOG_DATABASE_COLUMNS,
        "catalog_unregistered": CATALOG_UNREGISTERED,
        "database_pair_drift": DATABASE_PAIR_DRIFT,
        "registry_table_locations": REGISTRY_TABLE_LOCATIONS,
        "catalog_column_type_conflicts": CATALOG_COLUMN_TYPE_CONFLICTS,
        "catalog_column_blocks": CATALOG_COLUMN_BLOCKS,
        "qualified_name_split": QUALIFIED_NAME_SPLIT,
        "qualified_key": QUALIFIED_KEY,
        "request_rejects": REQUEST_REJECTS,
        "catalog_column_counts": CATALOG_COLUMN_COUNTS,
        "registry_page_chain": REGISTRY_PAGE_CHAIN,
        "registry_page_check": REGISTRY_PAGE_CHECK,
    }
