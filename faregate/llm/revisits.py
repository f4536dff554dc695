"""Resolve not-modified captures of a web archive to the full responses they stand for.

A crawler that gets "304 Not Modified" stores a revisit record without a payload.
Each revisit is joined to the latest earlier full response of the same page, and
kept only if its validators agree: the payload digest, else the entity tag, else the
modification date. Its headers then update those of the response, as HTTP permits.

The as-of join works in two steps, so that one page with a large part of all captures
does not end up in one task: within a slot of time a window finds the latest response,
and before the slot, one row per page and slot carries it over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that a 304 response may update.
PERMITTED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
SLOT_SECONDS = 6 * 3600


def plain_escapes(address: Column) -> Column:
    """Percent-escapes of letters, digits and ``-._~`` as themselves, all others with capital digits."""

    def read(part: Column, i: Column) -> Column:
        digits = F.upper(F.left(part, F.lit(2)))
        letter = F.char(F.conv(digits, 16, 10).cast("int"))
        start = F.when(letter.rlike("^[A-Za-z0-9._~-]$"), letter).otherwise(F.concat(F.lit("%"), digits))
        escaped = F.concat(start, F.substring(part, 3, 1 << 30))
        return F.when(i == 0, part).when(part.rlike("^[0-9A-Fa-f]{2}"), escaped).otherwise(F.concat(F.lit("%"), part))

    return F.when(F.contains(address, F.lit("%")), F.array_join(F.transform(F.split(address, "%"), read), "")).otherwise(address)


def without_dots(path: Column) -> Column:
    """A path with its ``.`` and ``..`` segments followed."""
    step = lambda done, s: (
        F.when(s == ".", done).when(s == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1)))).otherwise(F.concat(done, F.array(s)))
    )
    parts = F.split(path, "/")
    followed = F.aggregate(F.slice(parts, F.lit(2), F.size(parts)), F.slice(parts, 1, 1), step)
    return F.when(F.contains(path, F.lit("/.")), F.array_join(followed, "/")).otherwise(path)


def canonical_url(url: Column) -> Column:
    """One spelling for addresses of the same page: no scheme, ``www.``, default port, fragment or closing slash,
    no needless percent-escapes or dot segments, the host in lower case, the query's parts in order."""
    address = plain_escapes(F.regexp_replace(F.trim(url), "(?i)^[a-z][a-z0-9+.-]*://|#.*$", ""))
    host = F.regexp_replace(F.lower(F.regexp_extract(address, "^[^/?]*", 0)), "^www\\.|:(80|443)$", "")
    path = F.regexp_replace(without_dots(F.regexp_extract(address, "^[^/?]*([^?]*)", 1)), "/+$", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(address, "\\?(.*)$", 1), "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def resolve_revisits(captures: DataFrame, slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """Every revisit with the response it repeats.

    ``captures`` has record_id, url, captured_at (timestamp), kind (``response`` or
    ``revisit``), status, digest and headers (a map with names in lower case).
    Returns record_id, page, captured_at, ``outcome`` (``resolved``; ``changed`` if the
    validators disagree or there are none; ``missing`` without an earlier response),
    response_id, digest and the merged headers, which only a resolved revisit has.

    Only responses with status 200 count, and only if captured earlier, not at the
    same time; of several latest ones the largest record_id is taken. Rows without url
    or time can't be placed: revisits among them are ``missing``. Repeated rows are
    resolved alike.
    """
    response = F.when(
        (F.col("kind") == "response") & (F.col("status") == 200) & F.col("micros").isNotNull(),
        F.struct("micros", "record_id", "digest", F.array_sort(F.map_entries("headers")).alias("headers")),
    )
    placed = captures.select(
        "record_id", canonical_url(F.col("url")).alias("page"), "captured_at", "kind", "digest", "headers", "status", F.unix_micros("captured_at").alias("micros")
    )
    # Rows that can't be placed meet no response; a slot of their own each keeps them out of one task.
    can_place = F.col("page").isNotNull() & F.col("micros").isNotNull()
    slot = F.when(can_place, F.floor(F.col("micros") / (slot_seconds * 1_000_000))).otherwise(F.xxhash64("record_id"))
    placed = placed.withColumn("slot", slot).withColumn("response", response)
    in_slot = Window.partitionBy("page", "slot").orderBy("micros").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("page").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = placed.where(can_place).groupBy("page", "slot").agg(F.max("response").alias("last")).withColumn("carried", F.max("last").over(before)).drop("last")
    slots = slots.where("carried IS NOT NULL")
    known = placed.withColumn("latest", F.max("response").over(in_slot)).where("kind = 'revisit'").drop("response")
    joined = known.join(slots, ["page", "slot"], "left").withColumn(
        "found", F.when(can_place, F.coalesce("latest", "carried"))
    )
    theirs = F.map_from_entries("found.headers")
    same = F.coalesce(
        F.col("digest") == F.col("found.digest"),
        F.try_element_at("headers", F.lit("etag")) == F.try_element_at(theirs, F.lit("etag")),
        F.try_element_at("headers", F.lit("last-modified")) == F.try_element_at(theirs, F.lit("last-modified")),
        F.lit(False),
    )
    permitted = F.map_filter(F.coalesce("headers", F.expr("map()").cast("map<string,string>")), lambda name, _: name.isin(*PERMITTED_HEADERS))
    kept = F.map_filter(F.coalesce(theirs, F.expr("map()").cast("map<string,string>")), lambda name, _: ~F.map_contains_key(permitted, name))
    outcome = F.when(F.col("found").isNull(), "missing").when(same, "resolved").otherwise("changed")
    resolved = outcome == "resolved"
    return joined.select(
        "record_id",
        "page",
        "captured_at",
        outcome.alias("outcome"),
        F.when(resolved, F.col("found.record_id")).alias("response_id"),
        F.when(resolved, F.col("found.digest")).alias("digest"),
        F.when(resolved, F.map_concat(kept, permitted)).alias("headers"),
    )
