"""DuckDB SQL reference implementations of some of ``queries``, assuming unique document ids.

The statements favour simplicity over performance, so they are only suitable for small tables.
"""

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

# The reversed CRC-32 polynomial and the lookup table of remainders for each byte value.
_CRC32_POLYNOMIAL = 0xEDB88320
_CRC32_TABLE = [
    reduce(lambda c, _: c >> 1 ^ (c & 1) * _CRC32_POLYNOMIAL, range(8), n)
    for n in range(256)
]


def _crc32(text_expr: str) -> str:
    return f"""xor(4294967295, list_reduce(
        [('0x' || digits)::BIGINT FOR digits IN regexp_extract_all(hex({text_expr}), '..')],
        lambda c, byte: xor(c >> 8, {_CRC32_TABLE}[(xor(c, byte) & 255) + 1]),
        4294967295
    ))"""


IMPORTANCE_RANKING = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL SELECT NULL, text FROM benchmark)
), runs AS (
    SELECT doc_id, unnest([a, a || ' ' || b, a || ' ' || b || ' ' || c]) AS feature
    FROM (SELECT doc_id, unnest(words) a, unnest(words[2:]) b, unnest(words[3:]) c FROM texts)
), buckets AS MATERIALIZED (
    SELECT feature, {_crc32("feature")} % 10000 AS bucket FROM (SELECT DISTINCT feature FROM runs)
), features AS (
    SELECT doc_id, bucket FROM runs JOIN buckets USING (feature)
), gains AS (
    SELECT bucket, floor(1000 * ln(
        (t + 1) * (sum(s) OVER () + 10000)::DOUBLE / ((s + 1) * (sum(t) OVER () + 10000)::DOUBLE)
    ))::BIGINT AS gain
    FROM (SELECT bucket, count(doc_id) AS s, count(*) - s AS t FROM features GROUP BY bucket)
), scores AS (
    SELECT doc_id, is_eligible, count(gain) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight,
        (('0x' || sha256('42:' || doc_id)[:8])::BIGINT::DOUBLE + 0.5) / 4294967296 AS luck,
        weight + floor(-1000 * ln(-ln(luck)))::BIGINT AS score
    FROM (SELECT doc_id, len(words) >= 20 AS is_eligible FROM texts WHERE doc_id IS NOT NULL)
    LEFT JOIN (features JOIN gains USING (bucket)) USING (doc_id)
    GROUP BY doc_id, is_eligible
), places AS (
    SELECT *, row_number() OVER (ORDER BY is_eligible DESC, score DESC, doc_id) AS place,
        5 * count(*) FILTER (is_eligible) OVER () // 100 AS n_drawn
    FROM scores
)
SELECT doc_id, n_features, weight, score, CASE WHEN place <= n_drawn THEN place END AS rank
FROM places
"""

REMOVED_REPEATS = """
WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS bytes, octet_length(bytes) AS n_bytes
    FROM documents
), strings AS MATERIALIZED (
    SELECT doc_id, start, bytes[start + 1:start + 100] AS string
    FROM (SELECT doc_id, bytes, unnest(range(n_bytes - 99)) AS start FROM texts)
), repeats AS (
    SELECT doc_id, start FROM strings
    QUALIFY row_number() OVER (PARTITION BY string ORDER BY doc_id, start) > 1
), gaps AS (
    SELECT doc_id, start AS stop, is_end,
        lag(start + 100) OVER (PARTITION BY doc_id ORDER BY start) AS reached
    FROM (SELECT *, false AS is_end FROM repeats UNION ALL SELECT doc_id, n_bytes, true FROM texts)
    QUALIFY is_end OR reached IS NULL OR reached < stop
), pieces AS (
    SELECT doc_id, n_bytes, stop, hex(bytes[coalesce(reached, 0) + 1:stop]) AS digits
    FROM gaps JOIN texts USING (doc_id)
)
SELECT doc_id, n_bytes, (n_bytes - sum(length(digits)) // 2)::BIGINT AS n_removed,
    count(*) - 1 AS n_spans, sha256(unhex(string_agg(digits, '' ORDER BY stop))) AS kept_sha256
FROM pieces
GROUP BY doc_id, n_bytes
"""
