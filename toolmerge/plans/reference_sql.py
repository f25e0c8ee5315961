"""Reference SQL (DuckDB dialect) stating what the catalog jobs return.

Each constant is one SQL statement over the landed tables, registered as
views under their table names.  The statements are an independent, plain
relational statement of each job's result, used to test the Spark jobs on
small data.  Patterns are RE2 regular expressions.
"""

from __future__ import annotations


def _q(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


# Patterns shared with the Spark side, in RE2 form (no possessive quantifiers).
_QUOTED = _q(r"'((?:[^']|'')*)'")
_STATEMENT = _q(r"#[0-9]+\s*=(?:[^;']|'(?:[^']|'')*')*;")
_NAME_CLAUSE = _q(r"/\*\s*name\s*\*/\s*'((?:[^']|'')*)'")
_TIME_CLAUSE = _q(r"/\*\s*time_stamp\s*\*/\s*'((?:[^']|'')*)'")
_PLAIN = _q(r"[0-9]+\.?[0-9]*|\.[0-9]+")
_ANY = _q(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
_ISO_UTC = _q(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?")
_ISO_SPACE = _q(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?")
_ITEM_FIELDS = [
    "product_id", "gtc_generic_class_id", "gtc_vendor_class_id", "p21_value_change_timestamp",
    "p21_structure_change_timestamp", "p21_file_name", "p21_file_url", "gtc_generic_version", "unit_system",
]
_ALL_ITEM_COLUMNS = _ITEM_FIELDS + ["source_file", "delivered_at"]


def _iso_utc(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, {_ISO_UTC}) "
            f"THEN TRY_CAST(replace(replace({col}, 'Z', ''), 'T', ' ') AS TIMESTAMP) END")


def _iso_space(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, {_ISO_SPACE}) THEN TRY_CAST(replace({col}, 'T', ' ') AS TIMESTAMP) END"


def _plain(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, {_PLAIN}) THEN TRY_CAST({col} AS DOUBLE) END"


def _any(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, {_ANY}) THEN TRY_CAST({col} AS DOUBLE) END"


def _last_quoted(col: str) -> str:
    return f"regexp_extract_all({col}, {_QUOTED}, 1)[-1]"


def _labelled(label: str) -> str:
    stmt = f"list_filter(regexp_extract_all(content, {_STATEMENT}), lambda s: contains(s, {_q(label)}))[1]"
    return _last_quoted(stmt)


def _ordered_distinct(col: str) -> str:
    return f"list_filter({col}, lambda x, i: list_position({col}, x) = i)"


_PICTURES = _ordered_distinct(
    f"list_filter(regexp_extract_all(CASE WHEN strpos(content, '''product_picture''') > 0 "
    f"THEN substr(content, strpos(content, '''product_picture''') + 17) END, {_QUOTED}, 1), "
    f"lambda x: suffix(x, '.jpg'))"
)

_ITEM_SELECT = ", ".join(_ITEM_FIELDS + ["source_file", "timezone('UTC', delivered_at) AS delivered_at"])

#: Complete assortment items: all nine item fields present.
COMPLETE_ITEMS = f"SELECT {_ITEM_SELECT} FROM assortment_items WHERE " + " AND ".join(
    f"{f} IS NOT NULL" for f in _ITEM_FIELDS
)

#: One row per P21 file with its declared name, pictures, diameter and length.
PRODUCT_FACTS = f"""
SELECT path,
       regexp_extract(content, {_NAME_CLAUSE}, 1) AS p21_file_name,
       coalesce({_PICTURES}, []::VARCHAR[]) AS picture_names,
       {_plain(_labelled('body diameter'))} AS body_diameter,
       {_plain(_labelled('body length'))} AS body_length
FROM product_files
"""

#: Classes with their English names.
CLASS_NAMES = """
SELECT id, parent_id, modified_date AS class_modified,
       list_transform(list_filter(node_name.string_with_language, lambda e: e.language = 'eng'), lambda e: e.string_value) AS node_names,
       list_transform(list_filter(preferred_name.string_with_language, lambda e: e.language = 'eng'), lambda e: e.string_value) AS preferred_names
FROM gtc_classes
"""

#: Decodable pictures with their bare file names.
PICTURE_NAMES = """
SELECT origin, string_split(origin, '/')[-1] AS image_name, height, width, n_channels, mode, data
FROM {table} WHERE height <> -1
"""

#: Parsed library documents (one valid JSON object each).
PARSED_DOCUMENTS = """
SELECT doc_path, CAST(doc_text AS JSON) AS j, json_extract_string(CAST(doc_text AS JSON), '$.version') AS version
FROM library_documents
WHERE json_valid(doc_text) AND json_type(CAST(doc_text AS JSON)) = 'OBJECT'
"""

#: One row per library entry: path, position, document version and the entry JSON.
LIBRARY_ENTRIES = f"""
SELECT doc_path, version AS doc_version, CAST(u.position AS INTEGER) AS position, u.entry AS entry
FROM (
  SELECT doc_path, version,
         unnest(list_transform(json_extract(j, '$.data[*]'), lambda e, i: {{'position': i - 1, 'entry': e}})) AS u
  FROM ({PARSED_DOCUMENTS})
  WHERE json_type(j, '$.data') = 'ARRAY'
)
"""

#: Typed fields of each library entry.
LIBRARY_FIELDS = f"""
SELECT doc_path, position, doc_version, entry,
       json_extract_string(entry, '$."product-id"') AS product_id,
       json_extract_string(entry, '$."product-link"') AS product_link,
       json_extract_string(entry, '$.type') AS tool_type,
       json_extract_string(entry, '$.unit') AS unit,
       json_extract_string(entry, '$.GRADE') AS grade,
       TRY_CAST(json_extract_string(entry, '$.holder.last_modified') AS BIGINT) AS last_modified_ms,
       TRY_CAST(json_extract_string(entry, '$.geometry.DC') AS DOUBLE) AS dc,
       TRY_CAST(json_extract_string(entry, '$.geometry.LCF') AS DOUBLE) AS lcf
FROM ({LIBRARY_ENTRIES})
"""

_IMAGE = "{'origin': p.origin, 'height': p.height, 'width': p.width, 'nChannels': p.n_channels, 'mode': p.mode, 'data': p.data}"

_PACKAGE_INFO = "'{' || concat_ws(',', " + ", ".join(
    f"CASE WHEN {c} IS NOT NULL THEN '\"{c}\":' || to_json({c}) END"
    for c in ["gtc_generic_class_id", "gtc_vendor_class_id", "p21_file_name", "id", "parent_id"]
) + ") || '}'"

#: Vendor A's assembled feed.
PACKAGE_FEED = f"""
WITH facts AS ({PRODUCT_FACTS}),
pics AS ({PICTURE_NAMES.format(table='product_pictures')}),
refs AS (SELECT path, unnest(picture_names) AS image_name FROM facts),
matches AS (SELECT r.path, p.image_name, {_IMAGE} AS image FROM refs r JOIN pics p ON r.image_name = p.image_name),
files AS (
  SELECT f.path, f.p21_file_name, f.body_diameter, f.body_length, m.image, m.image_name
  FROM facts f LEFT JOIN matches m ON f.path = m.path
  WHERE f.p21_file_name <> ''
)
SELECT c.product_id, c.gtc_generic_class_id, c.gtc_vendor_class_id, c.p21_file_name, c.p21_file_url,
       c.gtc_generic_version, c.unit_system, k.id, k.parent_id, k.class_modified, k.node_names, k.preferred_names,
       f.path, f.body_diameter, f.body_length, f.image, f.image_name
FROM ({COMPLETE_ITEMS}) c
LEFT JOIN ({CLASS_NAMES}) k ON c.gtc_generic_class_id = k.id
LEFT JOIN files f ON c.p21_file_name = f.p21_file_name
"""


def _join(col: str) -> str:
    return f"array_to_string(list_transform({col}, lambda x: coalesce(x, 'null')), ', ')"


#: Vendor A as tools rows.
PACKAGE_TOOLS = f"""
SELECT p21_file_url AS file_url, product_id, unit_system,
       {_iso_space('class_modified')} AS modified_date,
       '[' || {_join('node_names')} || ']' AS parent_class,
       replace(replace({_join('preferred_names')}, '[', ''), ']', '') AS description,
       body_diameter, body_length, image, image_name, gtc_generic_version AS version,
       'vendor_a' AS producer, {_PACKAGE_INFO} AS additional_info
FROM ({PACKAGE_FEED})
"""

#: Label/type matches of library pictures: the label contains the type.
TYPE_MATCHES = f"""
SELECT t.tool_type, replace(p.image_name, '_', ' ') AS image_label, {_IMAGE} AS image
FROM (SELECT DISTINCT tool_type FROM ({LIBRARY_FIELDS}) WHERE tool_type IS NOT NULL) t
JOIN ({PICTURE_NAMES.format(table='library_images')}) p ON contains(replace(p.image_name, '_', ' '), t.tool_type)
"""

_MAPPED = ["guid", "type", "unit", "GRADE", "holder", "product-id", "product-link", "post-process", "start-values", "vendor"]

# A JSON merge patch with a null per mapped key removes exactly those keys.
_RESIDUAL = "CAST(json_merge_patch(entry, " + _q("{" + ",".join(f'"{k}":null' for k in _MAPPED) + "}") + ") AS VARCHAR)"

#: Vendor B's assembled feed.
LIBRARY_FEED = f"""
SELECT e.doc_path, e.position, e.doc_version AS version, e.product_id, e.tool_type, m.image,
       m.image_label AS image_name, e.entry, e.product_link, e.unit, e.grade, e.last_modified_ms, e.dc, e.lcf
FROM ({LIBRARY_FIELDS}) e LEFT JOIN ({TYPE_MATCHES}) m ON e.tool_type = m.tool_type
"""

#: Vendor B as tools rows; ``additional_info`` is the entry minus the mapped keys.
LIBRARY_TOOLS = f"""
SELECT product_link AS file_url, product_id, unit AS unit_system,
       make_timestamp(CAST((last_modified_ms - last_modified_ms % 1000) // 1000 AS BIGINT) * 1000000) AS modified_date,
       grade AS parent_class, tool_type AS description, dc AS body_diameter, lcf AS body_length,
       image, image_name, version, 'vendor_b' AS producer,
       {_RESIDUAL} AS additional_info
FROM ({LIBRARY_FEED})
"""

#: The unified tools table.
TOOLS = f"SELECT * FROM ({PACKAGE_TOOLS}) UNION ALL BY NAME SELECT * FROM ({LIBRARY_TOOLS})"


def over_tools(sql: str) -> str:
    """``sql`` (reading a relation ``tools``) with the tools table defined in front."""
    return f"WITH tools AS ({TOOLS})\n{sql}"


# --- assortment -------------------------------------------------------------

#: Distinct assortment rows.
DISTINCT_ITEMS = f"SELECT DISTINCT {_ITEM_SELECT} FROM assortment_items"

#: Complete items under the unified column names.
RESHAPED_ITEMS = f"""
SELECT product_id, p21_file_url AS file_url, unit_system, gtc_generic_version AS version FROM ({COMPLETE_ITEMS})
"""

_TEXT_ORDER = ", ".join(f"CAST({c} AS VARCHAR) ASC NULLS FIRST" for c in _ALL_ITEM_COLUMNS)

#: Newest version of each product.
LATEST_ITEMS = f"""
SELECT {_ITEM_SELECT} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY product_id
    ORDER BY {_iso_utc('p21_value_change_timestamp')} DESC NULLS LAST, delivered_at DESC NULLS LAST,
             source_file DESC NULLS LAST, {_TEXT_ORDER}) AS rn
  FROM assortment_items
) WHERE rn = 1
"""

#: Rows delivered after a newer version of their product.
LATE_DELIVERIES = f"""
WITH dated AS (
  SELECT product_id, source_file, delivered_at, {_iso_utc('p21_value_change_timestamp')} AS changed_at
  FROM assortment_items
), seen AS (
  SELECT d.product_id, d.source_file, d.delivered_at, d.changed_at,
         (SELECT max(e.changed_at) FROM dated e
          WHERE e.product_id = d.product_id AND e.delivered_at < d.delivered_at) AS newest_seen
  FROM dated d WHERE d.changed_at IS NOT NULL
)
SELECT product_id, source_file, timezone('UTC', delivered_at) AS delivered_at, changed_at, newest_seen
FROM seen WHERE newest_seen > changed_at
"""

_CHANGE_ORDER = (f"changed ASC, delivered_at ASC NULLS FIRST, source_file ASC NULLS FIRST, "
                 + ", ".join(f"{c} ASC NULLS FIRST" for c in _ITEM_FIELDS))

#: Changed item fields between consecutive versions of each product.
ITEM_CHANGE_LOG = f"""
WITH d AS (
  SELECT DISTINCT *, {_iso_utc('p21_value_change_timestamp')} AS changed FROM assortment_items
), o AS (
  SELECT *, row_number() OVER w AS n, lag(changed) OVER w AS prev_changed,
         {', '.join(f'lag({c}) OVER w AS prev_{c}' for c in _ITEM_FIELDS)}
  FROM d WHERE changed IS NOT NULL
  WINDOW w AS (PARTITION BY product_id ORDER BY {_CHANGE_ORDER})
), c AS (
  SELECT product_id, prev_changed AS from_changed_at, changed AS to_changed_at, n,
         list_filter([{', '.join(f"CASE WHEN {c} IS DISTINCT FROM prev_{c} THEN '{c}' END" for c in sorted(_ITEM_FIELDS))}],
                     lambda x: x IS NOT NULL) AS changed_fields
  FROM o
)
SELECT product_id, from_changed_at, to_changed_at, changed_fields FROM c WHERE n > 1 AND len(changed_fields) > 0
"""

_PROBLEMS = "list_sort(list_filter([" + ", ".join(
    [f"CASE WHEN {f} IS NULL THEN 'missing:{f}' END, CASE WHEN {f} = '' THEN 'empty:{f}' END" for f in _ITEM_FIELDS]
    + [f"CASE WHEN {f} <> '' AND ({_iso_utc(f)}) IS NULL THEN 'bad_time:{f}' END"
       for f in ["p21_value_change_timestamp", "p21_structure_change_timestamp"]]
) + "], lambda r: r IS NOT NULL))"

#: Assortment rows failing a check, with their reasons.
ITEM_PROBLEMS = f"""
SELECT product_id, source_file, timezone('UTC', delivered_at) AS delivered_at, reasons
FROM (SELECT *, {_PROBLEMS} AS reasons FROM assortment_items) WHERE len(reasons) > 0
"""

# --- classes ----------------------------------------------------------------

#: Class modification texts as timestamps.
CLASS_DATES = f"SELECT id, modified_date AS modified_text, {_iso_space('modified_date')} AS modified_date FROM gtc_classes"

#: English names of each class.
ENGLISH_NAMES = f"SELECT id, node_names, preferred_names FROM ({CLASS_NAMES})"

#: Flat parent class and description texts of each class.
FLAT_NAMES = f"""
SELECT id, '[' || {_join('node_names')} || ']' AS parent_class,
       replace(replace({_join('preferred_names')}, '[', ''), ']', '') AS description
FROM ({CLASS_NAMES})
"""

#: One row per name entry.
NAMES_BY_LANGUAGE = """
SELECT id, 'node' AS name_kind, CAST(u.i - 1 AS INTEGER) AS position, u.e.language AS language, u.e.string_value AS string_value
FROM (SELECT id, unnest(list_transform(node_name.string_with_language, lambda e, i: {'e': e, 'i': i})) AS u FROM gtc_classes)
UNION ALL
SELECT id, 'preferred', CAST(u.i - 1 AS INTEGER), u.e.language, u.e.string_value
FROM (SELECT id, unnest(list_transform(preferred_name.string_with_language, lambda e, i: {'e': e, 'i': i})) AS u FROM gtc_classes)
"""

#: Chain of parents of every class.
CLASS_ANCESTRY = """
WITH RECURSIVE walk(id, path, nxt, status) AS (
  SELECT id, [id], parent_id, CASE WHEN parent_id IS NULL THEN 'ok' END FROM gtc_classes
  UNION ALL
  SELECT w.id,
         CASE WHEN c.id IS NOT NULL AND NOT list_contains(w.path, w.nxt) THEN list_append(w.path, w.nxt) ELSE w.path END,
         CASE WHEN c.id IS NOT NULL AND NOT list_contains(w.path, w.nxt) THEN c.parent_id ELSE w.nxt END,
         CASE WHEN c.id IS NULL THEN 'orphan' WHEN list_contains(w.path, w.nxt) THEN 'cycle'
              WHEN c.parent_id IS NULL THEN 'ok' END
  FROM walk w LEFT JOIN gtc_classes c ON w.nxt = c.id
  WHERE w.status IS NULL
)
SELECT id, path[-1] AS root_id, CAST(len(path) - 1 AS INTEGER) AS depth, path, status
FROM walk WHERE status IS NOT NULL
"""

#: Products per class, own and in the class's subtree.
CLASS_SUBTREE_COUNTS = f"""
WITH anc AS ({CLASS_ANCESTRY}),
own AS (SELECT gtc_generic_class_id AS id, count(*) AS n FROM ({LATEST_ITEMS}) GROUP BY 1),
spread AS (
  SELECT a2.ancestor AS id, sum(o.n) AS n
  FROM (SELECT id, unnest(list_distinct(path)) AS ancestor FROM anc) a2 JOIN own o ON a2.id = o.id
  GROUP BY 1
)
SELECT c.id, CAST(coalesce(o.n, 0) AS BIGINT) AS own_products, CAST(coalesce(s.n, 0) AS BIGINT) AS subtree_products
FROM gtc_classes c LEFT JOIN own o ON c.id = o.id LEFT JOIN spread s ON c.id = s.id
"""

# --- product files ------------------------------------------------------------

#: Declared file name of each file.
DECLARED_NAMES = f"SELECT path, regexp_extract(content, {_NAME_CLAUSE}, 1) AS p21_file_name FROM product_files"

#: Picture names of each file.
PICTURE_REFS = f"SELECT path, coalesce({_PICTURES}, []::VARCHAR[]) AS picture_names FROM product_files"

#: First body diameter statement's value of each file.
BODY_DIAMETERS = f"""
SELECT path, value_text, {_plain('value_text')} AS body_diameter
FROM (SELECT path, {_labelled('body diameter')} AS value_text FROM product_files)
"""

#: First body length statement's value of each file.
BODY_LENGTHS = f"""
SELECT path, value_text, {_plain('value_text')} AS body_length
FROM (SELECT path, {_labelled('body length')} AS value_text FROM product_files)
"""

_STATEMENTS = f"""
SELECT path, CAST(regexp_extract(s, '^#([0-9]+)', 1) AS BIGINT) AS entity,
       regexp_extract(s, '^#[0-9]+\\s*=\\s*([A-Za-z0-9_]*)', 1) AS kind, s
FROM (SELECT path, unnest(regexp_extract_all(content, {_STATEMENT})) AS s FROM product_files)
"""

#: Every numerical property with its unit and value in any notation.
NUMERIC_PROPERTIES = f"""
WITH st AS ({_STATEMENTS}),
units AS (SELECT path, entity, regexp_extract_all(s, {_QUOTED}, 1)[1] AS unit FROM st WHERE kind = 'UNIT'),
vals AS (
  SELECT path, entity, regexp_extract_all(s, {_QUOTED}, 1)[1] AS label,
         regexp_extract(s, {_q(r"(?s)\(\s*'(?:[^']|'')*'\s*,\s*[^,]*?\s*,\s*([^,]*?)\s*,")}, 1) AS unit_ref,
         {_last_quoted('s')} AS value_text
  FROM st WHERE kind = 'NUMERICAL_VALUE'
)
SELECT v.path, v.entity, v.label, u.unit, v.value_text, {_any('v.value_text')} AS value
FROM vals v LEFT JOIN units u
  ON v.path = u.path AND regexp_full_match(v.unit_ref, '#[0-9]+') AND u.entity = CAST(substr(v.unit_ref, 2) AS BIGINT)
"""

#: Every numerical property's value by the strict rule.
STRICT_NUMBERS = f"""
SELECT path, entity, label, value_text, {_plain('value_text')} AS value FROM ({NUMERIC_PROPERTIES})
"""

#: Files declaring several body diameters.
STEPPED_TOOLS = f"""
WITH d AS (
  SELECT path, list(v ORDER BY entity_pos) AS diameters FROM (
    SELECT path, entity_pos, {_plain('value_text')} AS v FROM (
      SELECT path, u.i AS entity_pos, regexp_extract_all(u.s, {_QUOTED}, 1) AS q,
             regexp_extract_all(u.s, {_QUOTED}, 1)[-1] AS value_text, u.s AS s
      FROM (SELECT path, unnest(list_transform(regexp_extract_all(content, {_STATEMENT}), lambda s, i: {{'s': s, 'i': i}})) AS u
            FROM product_files)
    ) WHERE regexp_matches(s, '^#[0-9]+\\s*=\\s*NUMERICAL_VALUE\\s*\\(') AND q[1] = 'body diameter'
  ) GROUP BY path
)
SELECT d.path, n.p21_file_name, CAST(len(diameters) AS INTEGER) AS step_count, diameters,
       coalesce(diameters[1] IS NOT NULL AND NOT list_bool_or(list_transform(diameters[2:], lambda v: coalesce(v > diameters[1], false))), false) AS first_is_largest
FROM d JOIN ({DECLARED_NAMES}) n ON d.path = n.path WHERE len(diameters) >= 2
"""

#: Newest issue of each declared file name.
LATEST_FACTS = f"""
SELECT p21_file_name, path, file_time, picture_names, body_diameter, body_length FROM (
  SELECT f.*, t.file_time, row_number() OVER (
    PARTITION BY f.p21_file_name ORDER BY t.file_time DESC NULLS LAST, t.modified_at DESC NULLS LAST, f.path DESC) AS rn
  FROM ({PRODUCT_FACTS}) f JOIN (
    SELECT path, modified_at,
           {_iso_utc(f"CASE WHEN regexp_matches(content, {_TIME_CLAUSE}) THEN regexp_extract(content, {_TIME_CLAUSE}, 1) END")} AS file_time
    FROM product_files) t ON f.path = t.path
  WHERE f.p21_file_name <> ''
) WHERE rn = 1
"""

# --- pictures ---------------------------------------------------------------------

#: Bare file name of every picture.
IMAGE_NAMES = """
SELECT origin, string_split(origin, '/')[-1] AS image_name FROM product_pictures
UNION ALL SELECT origin, string_split(origin, '/')[-1] FROM library_images
"""

#: Labels of decodable library pictures.
IMAGE_LABELS = f"SELECT origin, image_name, replace(image_name, '_', ' ') AS image_label FROM ({PICTURE_NAMES.format(table='library_images')})"

#: Decodable pictures of both folders.
DECODED_IMAGES = f"""
SELECT 'product_pictures' AS source, origin, image_name, height, width, n_channels, mode, data FROM ({PICTURE_NAMES.format(table='product_pictures')})
UNION ALL
SELECT 'library_images', origin, image_name, height, width, n_channels, mode, data FROM ({PICTURE_NAMES.format(table='library_images')})
"""

# --- library ----------------------------------------------------------------------

#: One row per library entry.
ENTRY_KEYS = f"SELECT doc_path, position, doc_version, product_id, tool_type FROM ({LIBRARY_FIELDS})"

#: Lifted entry fields.
ENTRY_FIELDS = f"""
SELECT doc_path, position, product_id, product_link, tool_type, unit, grade, last_modified_ms, dc, lcf FROM ({LIBRARY_FIELDS})
"""

#: Remaining top-level keys of each entry.
RESIDUAL_KEYS = f"""
SELECT doc_path, position,
       list_sort(list_filter(json_keys(entry), lambda k: NOT list_contains({_q('|'.join(_MAPPED))}.string_split('|'), k))) AS residual_keys
FROM ({LIBRARY_ENTRIES})
"""

#: Holder modification times as whole-second timestamps.
ENTRY_TIMES = f"""
SELECT doc_path, position, last_modified_ms,
       make_timestamp(CAST((last_modified_ms - last_modified_ms % 1000) // 1000 AS BIGINT) * 1000000) AS modified_date
FROM ({LIBRARY_FIELDS})
"""

#: Entry sizes in millimetres.
ENTRY_MILLIMETRES = f"""
SELECT doc_path, position, unit,
       CASE WHEN unit = 'inches' THEN dc * 25.4 ELSE dc END AS dc_mm,
       CASE WHEN unit = 'inches' THEN lcf * 25.4 ELSE lcf END AS lcf_mm
FROM ({LIBRARY_FIELDS})
"""

#: Newest entry per product.
LATEST_ENTRIES = f"""
SELECT product_id, doc_path, position, last_modified_ms FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY last_modified_ms DESC NULLS LAST, doc_path DESC, position DESC) AS rn
  FROM ({LIBRARY_FIELDS}) WHERE product_id IS NOT NULL AND product_id <> ''
) WHERE rn = 1
"""

_ENTRY_CHECKS = [("product-id", '$."product-id"'), ("type", "$.type"), ("unit", "$.unit"),
                 ("holder.last_modified", "$.holder.last_modified"), ("geometry.DC", "$.geometry.DC"),
                 ("geometry.LCF", "$.geometry.LCF")]

_ENTRY_PROBLEMS = "list_sort(list_filter([" + ", ".join(
    f"CASE WHEN json_extract(entry, '{p}') IS NULL OR json_type(json_extract(entry, '{p}')) = 'NULL' THEN 'missing:{n}' "
    f"WHEN CAST(json_extract(entry, '{p}') AS VARCHAR) = '\"\"' THEN 'empty:{n}' END"
    for n, p in _ENTRY_CHECKS
) + "], lambda r: r IS NOT NULL))"

#: Entries lacking needed fields, with reasons.
ENTRY_PROBLEMS = f"""
SELECT doc_path, position, product_id, reasons
FROM (SELECT *, {_ENTRY_PROBLEMS} AS reasons FROM ({LIBRARY_FIELDS})) WHERE len(reasons) > 0
"""

#: Library documents that cannot be read.
BAD_DOCUMENTS = """
SELECT doc_path,
       CASE WHEN NOT json_valid(doc_text) THEN 'not_json' ELSE 'no_data' END AS reason,
       CAST(octet_length(encode(doc_text)) AS BIGINT) AS text_bytes
FROM library_documents
WHERE NOT json_valid(doc_text)
   OR json_type(CAST(doc_text AS JSON)) <> 'OBJECT'
   OR coalesce(json_type(CAST(doc_text AS JSON), '$.data'), 'NULL') <> 'ARRAY'
"""

#: Both feeds' rows tagged with their producer.
PRODUCER_TAGS = f"""
SELECT 'vendor_a' AS producer, product_id FROM ({COMPLETE_ITEMS})
UNION ALL SELECT 'vendor_b', product_id FROM ({LIBRARY_FIELDS})
"""

# --- joins ------------------------------------------------------------------------

#: Complete items with their class.
ITEMS_WITH_CLASS = f"""
SELECT c.product_id, c.gtc_generic_class_id, c.gtc_vendor_class_id, c.p21_file_name, c.source_file,
       k.id, k.parent_id, k.modified_date AS class_modified
FROM ({COMPLETE_ITEMS}) c LEFT JOIN gtc_classes k ON c.gtc_generic_class_id = k.id
"""

#: Identifier JSON of each joined item.
PACKED_IDENTIFIERS = f"SELECT product_id, {_PACKAGE_INFO} AS additional_info FROM ({ITEMS_WITH_CLASS})"

#: Complete items with their product files.
ITEMS_WITH_FILES = f"""
SELECT c.product_id, c.p21_file_name, c.source_file, f.path, f.body_diameter, f.body_length
FROM ({COMPLETE_ITEMS}) c LEFT JOIN (SELECT * FROM ({PRODUCT_FACTS}) WHERE p21_file_name <> '') f
  ON c.p21_file_name = f.p21_file_name
"""

#: Product files with their pictures.
FILES_WITH_PICTURES = f"""
WITH facts AS ({PRODUCT_FACTS}),
m AS (SELECT r.path, p.image_name, p.origin
      FROM (SELECT path, unnest(picture_names) AS image_name FROM facts) r
      JOIN ({PICTURE_NAMES.format(table='product_pictures')}) p ON r.image_name = p.image_name)
SELECT f.path, m.image_name, m.origin FROM facts f LEFT JOIN m ON f.path = m.path
"""

#: Library entries with their type pictures.
ENTRIES_WITH_PICTURES = f"""
SELECT e.doc_path, e.position, e.tool_type, m.image_label, m.image.origin AS origin
FROM ({LIBRARY_FIELDS}) e LEFT JOIN ({TYPE_MATCHES}) m ON e.tool_type = m.tool_type
"""

#: Dangling references between the raw inputs.
DANGLING_REFERENCES = f"""
WITH c AS ({COMPLETE_ITEMS}), f AS ({PRODUCT_FACTS}),
pics AS ({PICTURE_NAMES.format(table='product_pictures')}),
refs AS (
  SELECT 'class' AS kind, gtc_generic_class_id AS ref FROM c WHERE gtc_generic_class_id NOT IN (SELECT id FROM gtc_classes WHERE id IS NOT NULL)
  UNION ALL SELECT 'file', p21_file_name FROM c WHERE p21_file_name NOT IN (SELECT p21_file_name FROM f)
  UNION ALL SELECT 'item', p21_file_name FROM f WHERE p21_file_name <> '' AND p21_file_name NOT IN (SELECT p21_file_name FROM c)
  UNION ALL SELECT 'picture', name FROM (SELECT unnest(picture_names) AS name FROM f) WHERE name NOT IN (SELECT image_name FROM pics)
  UNION ALL SELECT 'parent', parent_id FROM gtc_classes WHERE parent_id IS NOT NULL AND parent_id NOT IN (SELECT id FROM gtc_classes WHERE id IS NOT NULL)
)
SELECT kind, ref, count(*) AS rows FROM refs GROUP BY kind, ref
"""

#: Decodable pictures no product file names.
UNUSED_PICTURES = f"""
SELECT origin, image_name, CAST(octet_length(data) AS BIGINT) AS bytes
FROM ({PICTURE_NAMES.format(table='product_pictures')})
WHERE image_name NOT IN (SELECT unnest(picture_names) FROM ({PRODUCT_FACTS}))
"""

# --- reports over tools -------------------------------------------------------------

_MM = "CASE WHEN unit_system = 'inches' THEN body_diameter * 25.4 ELSE body_diameter END"
_LEN_MM = "CASE WHEN unit_system = 'inches' THEN body_length * 25.4 ELSE body_length END"

#: Diameter range and tool count per description.
DIAMETER_RANGE = over_tools("""
SELECT description, max(body_diameter) AS max_diameter, min(body_diameter) AS min_diameter, count(*) AS tool_count
FROM tools WHERE description IS NOT NULL GROUP BY description HAVING max(body_diameter) IS NOT NULL
""")

#: Diameter range, average and tool count per description.
DIAMETER_AVERAGE = over_tools("""
SELECT description, max(body_diameter) AS max_diameter, min(body_diameter) AS min_diameter,
       avg(body_diameter) AS avg_diameter, count(*) AS tool_count
FROM tools WHERE description IS NOT NULL GROUP BY description HAVING max(body_diameter) IS NOT NULL
""")

#: Millimetre diameter range and tool count per description.
DIAMETER_RANGE_MM = over_tools(f"""
SELECT description, max({_MM}) AS max_diameter_mm, min({_MM}) AS min_diameter_mm, count(*) AS tool_count
FROM tools WHERE description IS NOT NULL GROUP BY description HAVING max({_MM}) IS NOT NULL
""")

#: Rows per diameter, listed per unit system.
COUNT_BY_DIAMETER = over_tools("""
SELECT DISTINCT t.body_diameter, CAST(n.cnt AS BIGINT) AS count, t.unit_system
FROM tools t JOIN (SELECT body_diameter, count(*) AS cnt FROM tools GROUP BY 1) n ON t.body_diameter = n.body_diameter
""")

#: Rows per millimetre diameter, listed per unit system.
COUNT_BY_DIAMETER_MM = over_tools(f"""
SELECT DISTINCT m.diameter_mm, CAST(n.cnt AS BIGINT) AS count, m.unit_system
FROM (SELECT {_MM} AS diameter_mm, unit_system FROM tools WHERE body_diameter IS NOT NULL) m
JOIN (SELECT {_MM} AS diameter_mm, count(*) AS cnt FROM tools WHERE body_diameter IS NOT NULL GROUP BY 1) n
  ON m.diameter_mm = n.diameter_mm
""")

#: Each row with the count of rows sharing its diameter.
DIAMETER_GROUP_COUNTS = over_tools("""
SELECT producer, product_id, unit_system, body_diameter, count(*) OVER (PARTITION BY body_diameter) AS diameter_count
FROM tools WHERE body_diameter IS NOT NULL
""")

#: Rows per producer and 5 mm bucket.
DIAMETER_HISTOGRAM = over_tools(f"""
SELECT producer, CAST(floor(({_MM}) / 5.0) * 5.0 AS DOUBLE) AS bucket_from, count(*) AS tools
FROM tools WHERE body_diameter IS NOT NULL GROUP BY ALL
""")

#: The ten most common descriptions.
TOP_DESCRIPTIONS = over_tools("""
SELECT CAST(row_number() OVER (ORDER BY tool_count DESC, description ASC) AS INTEGER) AS rank, description, tool_count
FROM (SELECT description, count(*) AS tool_count FROM tools WHERE description IS NOT NULL GROUP BY 1)
ORDER BY tool_count DESC, description ASC LIMIT 10
""")


def _overlap(keywords: list[str]) -> str:
    words = "[" + ", ".join(_q(k) for k in keywords) + "]"
    return f"CAST(len(list_intersect(list_distinct(string_split(description, ' ')), {words})) AS INTEGER)"


#: Drill/flat keyword overlap per distinct description.
KEYWORD_OVERLAP = over_tools(f"""
SELECT description, {_overlap(['drill', 'flat'])} AS overlap FROM (SELECT DISTINCT description FROM tools WHERE description IS NOT NULL)
""")

#: Descriptions ranked by end/mill/drill overlap.
KEYWORD_RANKING = over_tools(f"""
SELECT CAST(row_number() OVER (ORDER BY overlap DESC, description ASC) AS INTEGER) AS rank, description, overlap, tools
FROM (SELECT description, {_overlap(['end', 'mill', 'drill'])} AS overlap, count(*) AS tools
      FROM tools WHERE description IS NOT NULL GROUP BY description)
WHERE overlap >= 1 ORDER BY overlap DESC, description ASC LIMIT 10
""")

#: Units per producer.
UNIT_MIX = over_tools("""
SELECT producer, unit_system, count(*) AS tools, count(DISTINCT product_id) AS products,
       coalesce(unit_system = 'inches', false) AS converted
FROM tools GROUP BY producer, unit_system
""")

#: Missing sizes per producer.
MISSING_SIZES = over_tools("""
SELECT producer, count(*) AS tools, count(*) FILTER (WHERE body_diameter IS NULL) AS no_diameter,
       count(*) FILTER (WHERE body_length IS NULL) AS no_length,
       count(*) FILTER (WHERE body_diameter IS NULL AND body_length IS NULL) AS no_size
FROM tools GROUP BY producer
""")

#: Picture coverage per producer.
IMAGE_COVERAGE = over_tools("""
SELECT producer, count(*) AS products, count(*) FILTER (WHERE image_rows > 0) AS with_image,
       count(*) FILTER (WHERE names >= 2) AS multi_image, CAST(sum(image_rows) AS BIGINT) AS image_rows
FROM (SELECT producer, product_id, count(*) FILTER (WHERE image IS NOT NULL) AS image_rows,
             count(DISTINCT image_name) AS names
      FROM tools WHERE product_id IS NOT NULL GROUP BY ALL)
GROUP BY producer
""")

#: Millimetre diameters of both vendors.
DIAMETER_OVERLAP = over_tools(f"""
SELECT diameter_mm, vendor_a_tools, vendor_b_tools FROM (
  SELECT {_MM} AS diameter_mm, count(*) FILTER (WHERE producer = 'vendor_a') AS vendor_a_tools,
         count(*) FILTER (WHERE producer = 'vendor_b') AS vendor_b_tools
  FROM tools WHERE body_diameter IS NOT NULL GROUP BY 1
) WHERE vendor_a_tools > 0 AND vendor_b_tools > 0
""")

#: Date span and staleness per producer.
FRESHNESS = over_tools("""
SELECT producer, min(modified_date) AS oldest, max(modified_date) AS newest,
       count(*) FILTER (WHERE modified_date IS NULL) AS undated,
       count(*) FILTER (WHERE modified_date < TIMESTAMP '2024-01-01 00:00:00') AS stale
FROM tools GROUP BY producer
""")

#: Products occupying several rows.
ROW_FANOUT = over_tools("""
SELECT producer, product_id, count(*) AS tools, count(DISTINCT image_name) AS images,
       count(DISTINCT modified_date) AS versions, count(*) - count(DISTINCT t) AS identical_rows
FROM (SELECT producer, product_id, image_name, modified_date, tools AS t FROM tools) WHERE product_id IS NOT NULL
GROUP BY producer, product_id HAVING count(*) >= 2
""")

#: Searches (rows without the picture struct, which the comparisons leave out).
SEARCH_KEYWORD = over_tools("SELECT * FROM tools WHERE contains(description, 'drill')")
SEARCH_ANY_KEYWORD = over_tools(
    "SELECT * FROM tools WHERE len(list_intersect(string_split(description, ' '), ['drill', 'flat'])) > 0")
SEARCH_MAX_DIAMETER = over_tools(f"SELECT *, {_MM} AS diameter_mm FROM tools WHERE {_MM} <= 50.0")
SEARCH_MIN_LENGTH = over_tools(f"SELECT *, {_LEN_MM} AS body_length_mm FROM tools WHERE {_LEN_MM} >= 50.0")
SEARCH_KEYWORDS_AND_DIAMETER = over_tools(
    f"SELECT *, {_MM} AS diameter_mm FROM tools "
    f"WHERE len(list_intersect(string_split(description, ' '), ['drill', 'flat'])) > 0 AND {_MM} <= 50.0")
SEARCH_BY_SIZE = over_tools(
    f"SELECT *, {_MM} AS diameter_mm, {_LEN_MM} AS body_length_mm FROM tools "
    f"WHERE {_MM} BETWEEN 6.0 AND 12.0 AND {_LEN_MM} >= 30.0")
