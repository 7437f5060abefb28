"""DuckDB CTEs that parse and validate the raw CSV lines in ``csv_lines``.

``judged`` contains each data line with its rejection ``reason``, if any. ``cells`` contains the
text of each expected column on each line.
"""

_KEY_HEADERS = "日期=dt,项目ID=project_id,广告位ID=slot_id"
_PRICING_HEADERS = "排期费用=planned_cost,实际费用=actual_cost,预估曝光=est_impressions,预估点击=est_clicks"
_METRIC_HEADERS = "曝光=impressions,点击=clicks"
_COUNT_HEADERS = (
    "代理曝光=agency_impressions,代理点击=agency_clicks,"
    "媒体曝光=media_impressions,媒体点击=media_clicks"
)
_SCHEDULE_HEADERS = f"{_KEY_HEADERS},媒体类型=media_type,资源属性=resource_attr,{_PRICING_HEADERS},备注=remark"
_HISTORY_HEADERS = (
    f"{_KEY_HEADERS},媒体类型=media_type,设备类型=device_type,资源属性=resource_attr,"
    f"{_PRICING_HEADERS},{_METRIC_HEADERS},{_COUNT_HEADERS},统计日期=stat_dt"
)
_CELL_PATTERN = '("([^"]|"")*"|[^,"]*)'

CELL_TEXTS = f"""
    CASE WHEN regexp_full_match(line_text, '{_CELL_PATTERN}(,{_CELL_PATTERN})*') THEN
        [CASE WHEN cell[1] = '"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
         FOR cell IN regexp_extract_all(line_text || ',', '{_CELL_PATTERN},', 1)] END"""


def day(expr: str) -> str:
    """Build SQL that parses ``expr`` as a date, yielding null if it is invalid."""
    pattern = "' *[0-9]{4}((-[0-9]{1,2}){2}|(/[0-9]{1,2}){2}) *'"
    return f"""CASE WHEN regexp_full_match({expr}, {pattern}) AND NOT contains({expr}, '0000')
                    THEN TRY_CAST({expr} AS DATE) END"""


PARSED_LINES = f"""
expected AS (
    SELECT folder, place, split_part(pair, '=', 1) AS header, split_part(pair, '=', 2) AS name
    FROM (SELECT folder, unnest(split(pairs, ',')) AS pair,
                 generate_subscripts(split(pairs, ','), 1) AS place
          FROM (VALUES ('history', '{_HISTORY_HEADERS}'),
                       ('feed', '日期=dt,项目id=project_id,资源位id=slot_id,{_METRIC_HEADERS}'),
                       ('schedule_history', '{_SCHEDULE_HEADERS}'),
                       ('schedule_current', '{_SCHEDULE_HEADERS}'),
                       ('adjustments', '{_KEY_HEADERS},{_PRICING_HEADERS},备注=remark'),
                       ('third_party', '{_KEY_HEADERS},{_COUNT_HEADERS}')) AS folders(folder, pairs))),
lines AS (
    SELECT *, regexp_extract(file_path, '^([^/]*)/', 1) AS folder, {CELL_TEXTS} AS texts
    FROM csv_lines WHERE folder IN (SELECT folder FROM expected)),
headers AS (
    SELECT file_path, folder, texts AS names FROM lines
    WHERE line_no = 1 AND line_text <> '' AND texts IS NOT NULL),
cells AS (
    SELECT file_path, line_no, name, list_position(names, header) AS position,
           texts[list_position(names, header)] AS text
    FROM lines JOIN headers USING (file_path, folder) JOIN expected USING (folder)),
bad_numbers AS (
    SELECT file_path, line_no, arg_min(name, position) AS name FROM cells
    WHERE trim(text, ' ') <> '' AND CASE
        WHEN name LIKE '%cost' THEN NOT regexp_full_match(text, ' *-?[0-9]+([.][0-9][0-9]?0*)? *')
                                    OR TRY_CAST(text AS DECIMAL(18,2)) IS NULL
        WHEN regexp_matches(name, '(_id|impressions|clicks)$') AND name NOT LIKE 'est%'
        THEN NOT regexp_full_match(text, ' *-?[0-9]+([.]0+)? *')
             OR TRY_CAST(split_part(text, '.', 1) AS BIGINT) IS NULL END
    GROUP BY ALL),
judged AS (
    SELECT folder, file_path, line_no, line_text,
           CASE WHEN names IS NULL THEN 'no_header'
                WHEN texts IS NULL THEN 'bad_quoting'
                WHEN len(texts) <> len(names) THEN 'cell_count'
                WHEN name IS NOT NULL THEN 'bad_number' END AS reason,
           CASE WHEN reason = 'bad_number' THEN name END AS bad_column
    FROM lines LEFT JOIN headers USING (file_path, folder)
    LEFT JOIN bad_numbers USING (file_path, line_no)
    WHERE line_no <> 1 AND line_text <> '')
"""
