"""Resolve "not modified" revisit records in a web archive (WARC 1.1, section 6.7.3).

These records contain only the headers of a 304 response. The payload comes from the latest earlier
full response for the same URL, provided their validators match. The stored headers are then
updated according to HTTP caching rules (RFC 9111, sections 3.2 and 4.3.4).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.operators.ordering import SLICE, range_partition
from hirelens.operators.ranking import top_k
from hirelens.scratch import checkpointed

RESOLVED, UNVERIFIED = "resolved", "unverified"
MISMATCH = "validator_mismatch"
NO_RESPONSE = "no_earlier_response"

# HTTP headers that a 304 response must not overwrite: those that describe the stored payload, and
# hop-by-hop headers.
FIXED_FIELDS = """content-encoding content-length content-md5 content-range content-type
    transfer-encoding connection keep-alive proxy-authenticate proxy-authentication-info
    proxy-authorization proxy-connection te trailer upgrade""".split()
# Query parameters that only track where a visitor came from.
TRACKING_PARAMETER = r"(?i)^(utm_\w+|fbclid|gclid|msclkid)(=|$)"

# Revisits sort before responses with the same timestamp, so only strictly earlier responses match.
_SORT_COLUMNS = [
    "canonical_url",
    "fetched_at",
    "is_full",
    "record_id",
    "headers",
    "url",
]
_ORIGINAL = -1
_BLANK_LINE = "\r\n\r\n"
_FOLDED_LINE = r"(?:[^\r\n]++|\r?\n[ \t])++"
_URL = r"(?s)^[\s<]*(?:([A-Za-z][A-Za-z0-9+.-]*)://)?(?:[^/?#@]*@)?([^/?#]*)([^?#]*)\??([^#]*)"


def parse_records(records: DataFrame, column: str = "record") -> DataFrame:
    """Parse a binary column of complete, uncompressed WARC records into their fields.

    ``headers`` holds the HTTP status line and header lines, and ``payload`` the bytes after them.
    Missing or malformed fields are null. Each input row produces one output row, including
    duplicates. Other columns are dropped, and empty input returns no rows.
    """
    record = F.col("record")
    with_headers = records.select(F.col(column).alias("record")).withColumn(
        "warc", _header_block(record)
    )
    warc = F.make_valid_utf8("warc")
    block = F.col("block")
    length = F.coalesce(
        _get_header(warc, "Content-Length").try_cast("int"), F.octet_length(record)
    )
    blocks = with_headers.withColumn(
        "block", F.substring(record, _body_start(F.col("warc")), length)
    )
    return blocks.withColumn("http", _header_block(block)).select(
        _get_header(warc, "WARC-Record-ID").alias("record_id"),
        _get_header(warc, "WARC-Type").alias("record_type"),
        _get_header(warc, "WARC-Target-URI").alias("url"),
        _get_header(warc, "WARC-Date").try_cast("timestamp").alias("fetched_at"),
        _get_header(warc, "WARC-Profile").alias("profile"),
        _get_header(warc, "WARC-Truncated").alias("truncated"),
        F.make_valid_utf8("http").alias("headers"),
        F.substring(block, _body_start(F.col("http")), F.octet_length(block)).alias(
            "payload"
        ),
    )


def canonical_url(url: Column) -> Column:
    """Strip a URL's scheme, userinfo, ``www.``, default port, fragment and tracking parameters.

    The host is lowercased, dot segments and percent-encoding are normalised (RFC 3986), and query
    parameters are sorted. The result is null if the URL has no host.
    """
    url = F.regexp_replace(url, r"[\s>]+$", "")
    scheme, host, path, query = (
        F.regexp_extract(url, _URL, group) for group in range(1, 5)
    )
    strip_pattern = F.when(F.lower(scheme) == "https", r"^www\.|:443$").otherwise(
        r"^www\.|:80$"
    )
    host = F.nullif(
        F.regexp_replace(F.lower(host), strip_pattern, F.lit("")), F.lit("")
    )
    path = _remove_dot_segments(_normalise_escapes(path))
    query = _normalise_escapes(query)
    parameters = F.filter(
        F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING_PARAMETER)
    )
    query = F.concat(F.lit("?"), F.array_join(F.sort_array(parameters), "&"))
    return F.concat(
        host, F.regexp_replace(path, "^$", "/"), F.regexp_replace(query, r"^\?$", "")
    )


def _normalise_escapes(component: Column) -> Column:
    """Decode percent-encoded letters, digits and ``-._~``, and uppercase all other escapes."""

    def normalise_chunk(chunk: Column) -> Column:
        escape = F.upper(F.regexp_extract(chunk, "^%[0-9A-Fa-f]{2}", 0))
        decoded = F.make_valid_utf8(F.unhex(F.substring(escape, 2, 2)).cast("string"))
        replacement = F.when(decoded.rlike(r"^[\w.~-]"), decoded).otherwise(escape)
        return F.concat(replacement, F.substr(chunk, F.length(escape) + 1))

    normalised = F.array_join(
        F.transform(F.split(component, "(?=%)"), normalise_chunk), ""
    )
    return F.when(component.contains("%"), normalised).otherwise(component)


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "/..", F.regexp_replace(acc, r"/[^/]*+\z", ""))
            .when(segment == "/.", acc)
            .otherwise(F.concat(acc, segment))
        )

    # A path ending in a dot segment refers to a directory, so add a trailing slash.
    segments = F.split(F.regexp_replace(path, r"/\.\.?\z", "$0/"), "(?=/)")
    return F.aggregate(segments, F.lit(""), apply_segment)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit, given records in the :func:`parse_records` schema.

    ``response_id`` and ``response_at`` identify the latest strictly earlier response for the same
    canonical URL with status 200, an id and no truncation. Timestamp ties go to the highest id.
    ``status`` is ``resolved`` if the ETags match (falling back to the Last-Modified dates),
    ``unverified`` if the revisit has neither validator, and otherwise ``validator_mismatch`` or
    ``no_earlier_response``. The first two statuses get the merged ``headers`` and the full
    ``payload``, even if it is empty or null; for the others, both columns are null.

    Records are deduplicated. A record without a URL or timestamp never matches. Other record types
    and other columns are ignored, and empty input returns no rows. Payloads can be any size and
    are shuffled only once.
    """
    record_type = F.lower("record_type")
    is_revisit = (record_type == "revisit") & F.col("profile").rlike(
        "/server-not-modified>?$"
    )
    is_full = (
        (record_type == "response")
        & F.col("headers").rlike(r"^HTTP/\S+ 200\b")
        & F.isnull("truncated")
        & F.isnotnull("record_id")
        & F.isnotnull("fetched_at")
    )
    # Filter after the checkpoint, or predicate pushdown would parse each record once per condition.
    events = records.select(
        canonical_url(F.col("url")).alias("canonical_url"),
        "fetched_at",
        F.when(is_full, True).when(is_revisit, False).alias("is_full"),
        "record_id",
        "headers",
        "url",
    )
    events = checkpointed(events).filter(F.isnotnull("is_full")).distinct()
    events = checkpointed(range_partition(events, _SORT_COLUMNS))
    carried = _carried_responses(events)

    incoming = F.col("headers")
    stored = F.col("response.headers")
    revisits = _join_previous_response(events, carried).withColumn(
        "status", _revisit_status(incoming, stored)
    )
    is_usable = F.col("status").isin(RESOLVED, UNVERIFIED)
    revisits = revisits.select(
        "record_id",
        "url",
        "canonical_url",
        "fetched_at",
        "status",
        F.col("response.record_id").alias("response_id"),
        F.col("response.fetched_at").alias("response_at"),
        F.when(is_usable, _merge_headers(stored, incoming)).alias("headers"),
        # Give revisits without a payload their own join key to avoid skewing a single task.
        F.when(is_usable, _record_digest("response."))
        .otherwise(_record_digest())
        .alias("source"),
        "copy",
    )
    payloads = _replicate_payloads(records.filter(record_type == "response"), carried)
    return revisits.join(payloads, ["source", "copy"], "left").drop("source", "copy")


def _carried_responses(events: DataFrame) -> DataFrame:
    """Return one row per range partition with the last response from all preceding partitions."""
    preceding = Window.orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    last_responses = events.groupBy(SLICE).agg(F.max(_response_struct()).alias("last"))
    return checkpointed(
        last_responses.select(SLICE, F.max("last").over(preceding).alias("carried"))
    )


def _join_previous_response(events: DataFrame, carried: DataFrame) -> DataFrame:
    """As-of join each revisit to the latest earlier ``response`` for the same URL.

    Events are evenly range-partitioned by URL and time, so one URL may span many tasks. The only
    outside row a partition needs is its carried-over response. That row is unioned in as an extra
    event to avoid broadcasting headers, and refers to the partition's own ``copy`` of the payload.
    """
    carried_events = carried.filter(F.isnotnull("carried")).select("carried.*", SLICE)
    events = events.withColumn("copy", F.lit(_ORIGINAL))
    url_window = Window.partitionBy(SLICE, "canonical_url").orderBy(*_SORT_COLUMNS[1:])
    running_window = url_window.rowsBetween(Window.unboundedPreceding, 0)
    latest = F.last(_response_struct("copy"), ignorenulls=True).over(running_window)
    return (
        events.unionByName(carried_events.withColumn("copy", F.col(SLICE)))
        .withColumn("response", F.when(F.isnotnull("canonical_url"), latest))
        .filter(~F.col("is_full"))
        .withColumn("copy", F.col("response.copy"))
    )


def _replicate_payloads(responses: DataFrame, carried: DataFrame) -> DataFrame:
    """Return each distinct response's ``payload``, plus a ``copy`` per partition it is carried into.

    This limits join skew: each copy serves at most one partition, however many revisits there are.
    """
    copy_ids = F.array_append(F.collect_list(SLICE), _ORIGINAL).alias("copies")
    copy_lookup = F.broadcast(
        carried.groupBy(_record_digest("carried.").alias("source")).agg(copy_ids)
    )
    copies = (
        responses.select(_record_digest().alias("source"), "payload")
        .join(copy_lookup, "source", "left")
        .withColumn("copy", F.explode(F.coalesce("copies", F.lit([_ORIGINAL]))))
    )
    return top_k(copies.drop("copies"), ["source", "copy"], ["payload"], 1).drop("rank")


def _response_struct(*extra_columns: str) -> Column:
    return F.when(F.col("is_full"), F.struct(*_SORT_COLUMNS, *extra_columns))


def _record_digest(prefix: str = "") -> Column:
    """Return a digest that distinguishes records even if they share a record id."""
    names = ("record_id", "url", "fetched_at", "headers")
    fields = [F.col(prefix + name).cast("string") for name in names]
    return F.unhex(F.md5(F.concat_ws("\0", *fields)))


def _revisit_status(incoming: Column, stored: Column) -> Column:
    # Use weak ETag comparison, which ignores the "W/" prefix.
    etags = [
        F.regexp_replace(_get_header(headers, "ETag"), "^W/", "")
        for headers in (incoming, stored)
    ]
    dates = [_get_header(headers, "Last-Modified") for headers in (incoming, stored)]
    return (
        F.when(stored.isNull(), NO_RESPONSE)
        .when(etags[0].isNull() & dates[0].isNull(), UNVERIFIED)
        .when(F.coalesce(etags[0] == etags[1], dates[0] == dates[1]), RESOLVED)
        .otherwise(MISMATCH)
    )


def _merge_headers(stored: Column, incoming: Column) -> Column:
    """Append the allowed incoming headers, dropping any stored headers with the same names."""

    def split_lines(headers: Column) -> Column:
        return F.regexp_extract_all(headers, F.lit(_FOLDED_LINE), 0)

    def get_name(line: Column) -> Column:
        return F.lower(F.trim(F.substring_index(line, ":", 1)))

    def is_allowed(line: Column) -> Column:
        connection = F.lower(F.coalesce(_get_header(incoming, "Connection"), F.lit("")))
        is_hop_by_hop = F.array_contains(
            F.split(connection, r"\s*,\s*"), get_name(line)
        )
        return (
            line.rlike(r"^[^\s:/]+:")
            & ~get_name(line).isin(FIXED_FIELDS)
            & ~is_hop_by_hop
        )

    def apply_updates(updates: Column) -> Column:
        def is_retained(old: Column) -> Column:
            return F.forall(updates, lambda new: get_name(new) != get_name(old))

        return F.array_join(
            F.concat(F.filter(split_lines(stored), is_retained), updates), "\r\n"
        )

    # Bind the updates to a lambda argument so they are evaluated once, not once per stored line.
    return F.transform(
        F.array(F.filter(split_lines(incoming), is_allowed)), apply_updates
    )[0]


def _get_header(headers: Column, name: str) -> Column:
    """Return the first value of the named header, or null if there is none."""
    pattern = rf"(?imd)^{name}:[ \t]*(\S(?:[^\r\n]*\S)?)"
    return F.get(F.regexp_extract_all(headers, F.lit(pattern), 1), 0)


def _header_block(message: Column) -> Column:
    return F.substring_index(message.cast("string"), _BLANK_LINE, 1)


def _body_start(headers: Column) -> Column:
    return F.octet_length(headers) + len(_BLANK_LINE) + 1
