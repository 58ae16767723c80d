r"""DuckDB statements that state what the batch jobs return.

Each constant is a self-contained query over the input tables registered as
views under their names (``posts``, ``hourly_counts``, ``count_lines``,
``requests``). They are written independently of the Spark plans, as plain
set-based SQL, and serve as the tests' reference results. Shared pieces are
common table expressions composed below.
"""

_POSTS_ONCE = "posts_once AS (SELECT DISTINCT post_id, ts, tweet FROM posts)"

_WORDS = """words AS (
  SELECT post_id, ts, CAST(pos AS INTEGER) AS pos, word FROM (
    SELECT post_id, ts, unnest(string_split(tweet, ' ')) AS word,
           generate_subscripts(string_split(tweet, ' '), 1) - 1 AS pos
    FROM posts_once)
  WHERE word <> '')"""

_MENTIONS = """mentions AS (
  SELECT post_id, ts, pos, substr(word, 2) AS hashtag FROM words WHERE starts_with(word, '#'))"""

_DAILY = """daily AS (
  SELECT hashtag, strftime(ts AT TIME ZONE 'UTC', '%Y%m%d') AS day, count(*) AS cnt
  FROM mentions GROUP BY ALL)"""

_SPEED_HOURS = """speed_hours AS (
  SELECT hashtag, strftime(ts AT TIME ZONE 'UTC', '%Y%m%d%H') AS hour, count(*) AS cnt
  FROM mentions GROUP BY ALL)"""

_VALID = """valid AS (
  SELECT * FROM hourly_counts
  WHERE hashtag IS NOT NULL AND count IS NOT NULL
    AND regexp_full_match(date, '[0-9]{10}')
    AND try_strptime(substr(date, 1, 8), '%Y%m%d') IS NOT NULL
    AND TRY_CAST(substr(date, 9, 2) AS INTEGER) < 24)"""

_BATCH = """batch AS (
  SELECT hashtag, substr(date, 1, 8) AS day, CAST(sum(count) AS BIGINT) AS cnt
  FROM valid GROUP BY ALL)"""

_BATCH_HOURS = """batch_hours AS (
  SELECT hashtag, date AS hour, CAST(sum(count) AS BIGINT) AS cnt FROM valid GROUP BY ALL)"""

_MERGED = """merged AS (
  SELECT hashtag, day, coalesce(b.cnt, s.cnt) AS cnt
  FROM batch b FULL JOIN daily s USING (hashtag, day))"""

_HOUR_MERGED = """hour_merged AS (
  SELECT hashtag, hour, coalesce(b.cnt, s.cnt) AS cnt
  FROM batch_hours b FULL JOIN speed_hours s USING (hashtag, hour))"""


def _timelines(source: str, name: str = "timelines") -> str:
    return f"""{name} AS (
  SELECT hashtag, '{{' || string_agg('"' || day || '":' || cnt, ',' ORDER BY day) || '}}' AS result
  FROM {source} GROUP BY hashtag)"""


_REQUESTS_ONCE = "requests_once AS (SELECT DISTINCT request_id, args FROM requests)"

_KEYS = """request_keys AS (
  SELECT request_id, CAST(pos AS INTEGER) AS pos, hashtag FROM (
    SELECT request_id, unnest(string_split(args, ' ')) AS hashtag,
           generate_subscripts(string_split(args, ' '), 1) - 1 AS pos
    FROM requests_once)
  WHERE hashtag <> '')"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_POST_CTES = (_POSTS_ONCE, _WORDS, _MENTIONS)
_VIEW_CTES = (*_POST_CTES, _DAILY, _VALID, _BATCH, _MERGED)

POST_WORDS = _with(_POSTS_ONCE, _WORDS) + "SELECT post_id, pos, word FROM words"

HASHTAG_MENTIONS = _with(*_POST_CTES) + (
    "SELECT post_id, pos, hashtag, strftime(ts AT TIME ZONE 'UTC', '%Y%m%d') AS day FROM mentions"
)

DAILY_MENTION_COUNTS = _with(*_POST_CTES, _DAILY) + "SELECT hashtag, day, cnt FROM daily"

HOURLY_MENTION_COUNTS = _with(*_POST_CTES, _SPEED_HOURS) + (
    "SELECT hashtag, hour AS date, cnt AS count FROM speed_hours"
)

DAILY_BATCH_TOTALS = _with(_VALID, _BATCH) + "SELECT hashtag, day, cnt FROM batch"

WEEKLY_BATCH_TOTALS = _with(_VALID) + """SELECT hashtag,
  strftime(date_trunc('week', strptime(substr(date, 1, 8), '%Y%m%d')), '%Y%m%d') || '00' AS period,
  CAST(sum(count) AS BIGINT) AS cnt
FROM valid GROUP BY ALL"""

SIX_HOUR_BATCH_TOTALS = _with(_VALID) + """SELECT hashtag,
  substr(date, 1, 8) || lpad(CAST((CAST(substr(date, 9, 2) AS INTEGER) // 6) * 6 AS VARCHAR), 2, '0') AS period,
  CAST(sum(count) AS BIGINT) AS cnt
FROM valid GROUP BY ALL"""

BATCH_RANGE_TOTALS = _with(_VALID) + """SELECT hashtag, CAST(sum(count) AS BIGINT) AS cnt
FROM valid
WHERE strptime(date, '%Y%m%d%H') >= TIMESTAMP '2024-02-12 00:00:00'
  AND strptime(date, '%Y%m%d%H') < TIMESTAMP '2024-02-19 06:00:00'
GROUP BY hashtag"""

BATCH_ROWS_OF_TAG = "SELECT label, date, count, hashtag FROM hourly_counts WHERE hashtag = 'bigmatch'"

COMPLETE_HOUR_POSTS = """SELECT DISTINCT post_id, ts, tweet FROM posts
WHERE ts < TIMESTAMPTZ '2024-03-27 08:00:00+00'"""

MERGED_DAILY_TIMELINE = _with(*_VIEW_CTES) + "SELECT hashtag, day, cnt FROM merged"

DAILY_TOP_HASHTAGS = _with(*_VIEW_CTES) + """SELECT day, CAST(rank AS INTEGER) AS rank, hashtag, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY cnt DESC, hashtag) AS rank FROM merged WHERE cnt > 0)
WHERE rank <= 10"""

HOUR_MERGED_DAILY_TIMELINE = _with(*_POST_CTES, _SPEED_HOURS, _VALID, _BATCH_HOURS, _HOUR_MERGED) + (
    "SELECT hashtag, substr(hour, 1, 8) AS day, CAST(sum(cnt) AS BIGINT) AS cnt FROM hour_merged GROUP BY ALL"
)

MERGED_HOURLY_TIMELINE = _with(*_POST_CTES, _SPEED_HOURS, _VALID, _BATCH_HOURS, _HOUR_MERGED) + (
    "SELECT hashtag, hour, cnt FROM hour_merged"
)

TRAILING_MERGED_DAYS = _with(*_VIEW_CTES) + (
    "SELECT hashtag, day, cnt FROM merged WHERE day BETWEEN '20240322' AND '20240331'"
)

WEEKLY_MERGED_TOTALS = _with(*_VIEW_CTES) + """SELECT hashtag,
  strftime(date_trunc('week', strptime(day, '%Y%m%d')), '%Y%m%d') AS week,
  CAST(sum(cnt) AS BIGINT) AS cnt
FROM merged GROUP BY ALL"""

DISAGREEING_DAYS = _with(*_POST_CTES, _DAILY, _VALID, _BATCH) + """SELECT hashtag, day,
  b.cnt AS batch_cnt, s.cnt AS speed_cnt
FROM batch b JOIN daily s USING (hashtag, day) WHERE b.cnt <> s.cnt"""

MERGED_TIMELINE_JSON = _with(*_VIEW_CTES, _timelines("merged")) + "SELECT hashtag, result FROM timelines"

RETAINED_MERGE = _with(
    *_POST_CTES,
    _DAILY,
    _VALID,
    _BATCH,
    "kept AS (SELECT * FROM daily WHERE day BETWEEN '20240325' AND '20240331')",
) + """SELECT hashtag, day, coalesce(b.cnt, s.cnt) AS cnt
FROM batch b FULL JOIN kept s USING (hashtag, day)"""

REQUEST_KEYS = _with(_REQUESTS_ONCE, _KEYS) + "SELECT request_id, pos, hashtag FROM request_keys"

LIVE_LOOKUP = _with(*_POST_CTES, _DAILY, _REQUESTS_ONCE, _KEYS) + """SELECT request_id, pos, hashtag, day, cnt
FROM request_keys LEFT JOIN daily USING (hashtag)"""

BATCH_LOOKUP = _with(_VALID, _BATCH, _REQUESTS_ONCE, _KEYS) + """SELECT request_id, pos, hashtag, day, cnt
FROM request_keys LEFT JOIN batch USING (hashtag)"""

_ANSWERS = """answers AS (
  SELECT request_id, pos, hashtag, coalesce(result, '{}') AS result
  FROM request_keys LEFT JOIN timelines USING (hashtag))"""

REQUEST_ANSWERS = _with(*_VIEW_CTES, _timelines("merged"), _REQUESTS_ONCE, _KEYS, _ANSWERS) + (
    "SELECT request_id, pos, hashtag, result FROM answers"
)

LIVE_ONLY_ANSWERS = _with(*_POST_CTES, _DAILY, _timelines("daily"), _REQUESTS_ONCE, _KEYS, _ANSWERS) + (
    "SELECT request_id, pos, hashtag, result FROM answers"
)

ANSWERS_AT_RECEIPT = _with(
    *_POST_CTES,
    _VALID,
    _BATCH,
    _REQUESTS_ONCE,
    _KEYS,
    "arrivals AS (SELECT post_id, min(arrived) AS arrived FROM posts GROUP BY ALL)",
    "asked AS (SELECT * FROM request_keys JOIN"
    " (SELECT request_id, min(received) AS received FROM requests GROUP BY ALL) USING (request_id))",
    """live AS (
  SELECT request_id, k.pos, strftime(ts AT TIME ZONE 'UTC', '%Y%m%d') AS day, count(*) AS cnt
  FROM asked k JOIN mentions m USING (hashtag) JOIN arrivals a USING (post_id)
  WHERE arrived <= received GROUP BY ALL)""",
    """loaded AS (
  SELECT request_id, pos, day, cnt FROM asked JOIN batch USING (hashtag)
  WHERE day < strftime(received AT TIME ZONE 'UTC', '%Y%m%d'))""",
    """timelines AS (
  SELECT request_id, pos, '{' || string_agg('"' || day || '":' || coalesce(b.cnt, l.cnt), ',' ORDER BY day) || '}' AS result
  FROM loaded b FULL JOIN live l USING (request_id, pos, day) GROUP BY ALL)""",
) + """SELECT request_id, pos, hashtag, coalesce(result, '{}') AS result
FROM request_keys LEFT JOIN timelines USING (request_id, pos)"""

REQUEST_REPLIES = _with(*_VIEW_CTES, _timelines("merged"), _REQUESTS_ONCE, _KEYS, _ANSWERS) + """SELECT
  r.request_id,
  coalesce(list(a.result ORDER BY a.pos) FILTER (WHERE a.pos IS NOT NULL), CAST([] AS VARCHAR[])) AS results
FROM requests_once r LEFT JOIN answers a USING (request_id)
GROUP BY r.request_id"""

CALL_ANSWERS = _with(*_VIEW_CTES, _timelines("merged")) + """SELECT coalesce(result, '{}') AS result
FROM (SELECT 'bigmatch' AS hashtag) k LEFT JOIN timelines USING (hashtag)"""

RECENT_REQUEST_ANSWERS = _with(
    *_VIEW_CTES,
    "recent AS (SELECT * FROM merged WHERE day BETWEEN '20240322' AND '20240331')",
    _timelines("recent"),
    _REQUESTS_ONCE,
    _KEYS,
    _ANSWERS,
) + "SELECT request_id, pos, hashtag, result FROM answers"

_PARSED_LINES = r"""parsed AS (
  SELECT file, line_no, t, len(a) AS n,
         nullif(a[1], '\N') AS label, nullif(a[2], '\N') AS date,
         nullif(a[3], '\N') AS count_text, nullif(a[4], '\N') AS hashtag
  FROM (SELECT file, line_no, t, string_split(t, chr(9)) AS a FROM (
          SELECT file, line_no,
                 CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t
          FROM count_lines))),
good AS (
  SELECT file, line_no, label, date, CAST(count_text AS INTEGER) AS count, hashtag FROM parsed
  WHERE t <> '' AND n = 4
    AND regexp_full_match(date, '[0-9]{10}')
    AND try_strptime(substr(date, 1, 8), '%Y%m%d') IS NOT NULL
    AND TRY_CAST(substr(date, 9, 2) AS INTEGER) < 24
    AND (count_text IS NULL OR (regexp_full_match(count_text, '0*[0-9]{1,10}')
         AND TRY_CAST(count_text AS BIGINT) <= 2147483647)))"""

GOOD_COUNT_LINES = _with(_PARSED_LINES) + "SELECT file, line_no, label, date, count, hashtag FROM good"

LOADED_BATCH_VIEW = _with(_PARSED_LINES) + "SELECT label, date, count, hashtag FROM good"

STORED_BATCH_VIEW = "SELECT label, date, count, hashtag FROM hourly_counts"

REBUILT_BATCH_VIEW = _with(*_POST_CTES) + """SELECT 'hour' AS label,
  strftime(ts AT TIME ZONE 'UTC', '%Y%m%d%H') AS date, CAST(count(*) AS INTEGER) AS count, hashtag
FROM mentions WHERE ts < TIMESTAMPTZ '2024-03-27 08:00:00+00'
GROUP BY ALL"""

LIVE_DAILY_VIEW = DAILY_MENTION_COUNTS

LIVE_HOURLY_VIEW = _with(*_POST_CTES, _SPEED_HOURS) + "SELECT hashtag, hour, cnt FROM speed_hours"

RETAINED_LIVE_VIEW = _with(*_POST_CTES, _DAILY) + (
    "SELECT hashtag, day, cnt FROM daily WHERE day BETWEEN '20240325' AND '20240331'"
)

INGESTED_POSTS = """SELECT post_id, ts, arrived, user_id, tweet,
  strftime(ts AT TIME ZONE 'UTC', '%Y%m%d') AS day
FROM posts"""

ARCHIVED_POSTS = """SELECT DISTINCT post_id, ts, user_id, tweet,
  strftime(ts AT TIME ZONE 'UTC', '%Y%m%d') AS day
FROM posts"""

WEEKLY_CYCLE_TIMELINES = _with(
    *_POST_CTES,
    _DAILY,
    _VALID,
    _BATCH,
    "arrivals AS (SELECT post_id, min(arrived) AS arrived FROM posts GROUP BY ALL)",
    """recounted AS (
  SELECT hashtag, strftime(ts AT TIME ZONE 'UTC', '%Y%m%d') AS day, count(*) AS cnt
  FROM mentions JOIN arrivals USING (post_id) WHERE arrived < TIMESTAMPTZ '2024-03-25 00:00:00+00' GROUP BY ALL)""",
) + """SELECT hashtag, day, cnt FROM batch WHERE day < '20240304'
UNION ALL SELECT hashtag, day, cnt FROM recounted WHERE day BETWEEN '20240304' AND '20240324'
UNION ALL SELECT hashtag, day, cnt FROM daily WHERE day BETWEEN '20240325' AND '20240331'"""

LATE_POST_CORRECTIONS = _with(
    *_POST_CTES,
    "arrivals AS (SELECT post_id, min(arrived) AS arrived FROM posts GROUP BY ALL)",
) + """SELECT hashtag, strftime(ts AT TIME ZONE 'UTC', '%Y%m%d%H') AS date,
  count(*) FILTER (WHERE arrived < TIMESTAMPTZ '2024-03-25 00:00:00+00') AS old_count, count(*) AS new_count
FROM mentions JOIN arrivals USING (post_id)
WHERE ts < TIMESTAMPTZ '2024-03-25 00:00:00+00'
GROUP BY ALL HAVING old_count <> new_count"""

_ASKED = """asked AS (SELECT * FROM request_keys JOIN (
  SELECT request_id, min(received) AT TIME ZONE 'UTC' AS received FROM requests GROUP BY ALL) USING (request_id))"""

TEN_DAYS_BEFORE_REQUESTS = _with(_VALID, _REQUESTS_ONCE, _KEYS, _ASKED) + """SELECT request_id, pos, a.hashtag,
  CAST(coalesce(sum(v.count), 0) AS BIGINT) AS cnt
FROM asked a LEFT JOIN valid v ON v.hashtag = a.hashtag
  AND strptime(v.date, '%Y%m%d%H') >= date_trunc('hour', received) - INTERVAL 240 HOURS
  AND strptime(v.date, '%Y%m%d%H') < date_trunc('hour', received)
GROUP BY ALL"""

ANSWERS_BY_VIEW_PAIR = _with(
    *_POST_CTES,
    _REQUESTS_ONCE,
    _KEYS,
    _ASKED,
    "pairs AS (SELECT DISTINCT date_trunc('day', received) AS t, date_trunc('week', received) AS m FROM asked)",
    "arrivals AS (SELECT post_id, min(arrived) AT TIME ZONE 'UTC' AS arrived FROM posts GROUP BY ALL)",
    """counted AS (
  SELECT t, hashtag, strftime(ts AT TIME ZONE 'UTC', '%Y%m%d') AS day, count(*) AS cnt
  FROM mentions JOIN arrivals USING (post_id)
  JOIN pairs ON arrived < CASE WHEN ts AT TIME ZONE 'UTC' < m THEN m ELSE t END GROUP BY ALL)""",
    """timelines AS (
  SELECT t, hashtag, '{' || string_agg('"' || day || '":' || cnt, ',' ORDER BY day) || '}' AS result
  FROM counted GROUP BY ALL)""",
) + """SELECT request_id, pos, a.hashtag, strftime(received, '%Y%m%d') AS pair, coalesce(result, '{}') AS result
FROM asked a LEFT JOIN timelines l ON l.hashtag = a.hashtag AND l.t = date_trunc('day', received)"""

WEEKLY_AUTHORS = _with(*_POST_CTES) + """SELECT hashtag,
  strftime(date_trunc('week', m.ts AT TIME ZONE 'UTC'), '%Y%m%d') AS week, CAST(count(DISTINCT user_id) AS DOUBLE) AS authors
FROM mentions m JOIN (SELECT DISTINCT post_id, user_id FROM posts) USING (post_id) GROUP BY ALL"""

MENTIONS_BY_HASHTAG = _with(*_POST_CTES) + "SELECT hashtag, count(*) AS cnt FROM mentions GROUP BY ALL"

RELATED_HASHTAGS = _with(*_POST_CTES, "named AS (SELECT DISTINCT post_id, hashtag FROM mentions)") + """SELECT * FROM (
  SELECT a.hashtag, CAST(row_number() OVER (PARTITION BY a.hashtag ORDER BY count(*) DESC, b.hashtag) AS INTEGER) AS rank,
    b.hashtag AS related, count(*) AS posts
  FROM named a JOIN named b ON a.post_id = b.post_id AND a.hashtag <> b.hashtag GROUP BY a.hashtag, b.hashtag)
WHERE rank <= 10"""

DAILY_COUNTS_WITHOUT_AUTHOR = _with(
    "posts_once AS (SELECT DISTINCT post_id, ts, tweet FROM posts WHERE user_id IS DISTINCT FROM 902134567788120001)",
    *_POST_CTES[1:],
    _DAILY,
) + "SELECT hashtag, day, cnt FROM daily"
