"""Resolution of "not modified" captures in web archives.

A crawler that asks again for a known page may get a 304 response without a body. Such a
revisit stands for the latest earlier full response of the same canonical URL. It is resolved
if its validator agrees: the entity tag where it has one, else the modification date. The
stored response's headers are then updated from the revisit, but for those that describe the
missing body.

Captures of one URL are split by day, and each day begins with the last full response of the
days before, so a URL that is captured very often is not one task's work. A capture without
URL or time resolves to nothing. Of captures at the same instant the smaller record id is the
earlier one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers about the transferred body, which a 304 response must not change.
BODY_HEADERS = ["content-encoding", "content-length", "content-range", "content-type",
                "transfer-encoding"]


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case, no default port or fragment, sorted parameters."""
    plain = F.regexp_replace(F.trim(url), "#.*$", "")
    head = F.lower(F.regexp_extract(plain, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)", 1))
    rest = F.substring(plain, F.length(head) + 1, F.length(plain))
    head = F.regexp_replace(F.regexp_replace(head, r"^(http://.*):80$", "$1"),
                            r"^(https://.*):443$", "$1")
    path = F.regexp_extract(rest, r"^([^?]*)", 1)
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&")), "&")
    return F.concat(head, F.when(path == "", "/").otherwise(path),
                    F.when(query == "", "").otherwise(F.concat(F.lit("?"), query)))


def _tag(header: Column) -> Column:
    return F.regexp_replace(header, "^W/", "")


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """``captures`` has record_id, url, captured_at, status and headers (a map with keys in
    lower case). Returns each revisit with the ``source_id`` of the response that it stands
    for, the ``outcome`` (matched, changed, unverified, missing) and the merged ``headers``."""
    rows = captures.select(
        "record_id", canonical_url(F.col("url")).alias("url"), "captured_at", "headers",
        (F.col("status") == 304).alias("revisit"), (F.col("status") == 200).alias("full"),
        F.to_date("captured_at").alias("day"))
    response = F.when(F.col("full") & F.col("captured_at").isNotNull(), F.struct(
        "captured_at", "record_id", F.map_entries("headers").alias("headers")))
    rows = rows.withColumn("response", response).drop("full")
    last = F.struct("response.captured_at", "response.record_id")
    ends = (rows.where("response is not null and url is not null").groupBy("url", "day")
            .agg(F.max_by("response", last).alias("response")))
    days = rows.where("revisit").select("url", "day").distinct().join(ends, ["url", "day"], "full")
    before = Window.partitionBy("url").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("url", "day", F.last("response", True).over(before).alias("carried"))
    so_far = (Window.partitionBy("url", "day").orderBy("captured_at", "record_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    found = (rows.withColumn("same_day", F.last("response", True).over(so_far)).where("revisit")
             .join(carried, ["url", "day"], "left")
             .withColumn("source", F.coalesce("same_day", "carried"))
             .withColumn("old", F.map_from_entries("source.headers")))
    mine, old = F.col("headers"), F.col("old")
    agrees = F.when(mine["etag"].isNotNull(), _tag(mine["etag"]).eqNullSafe(_tag(old["etag"]))).when(
        mine["last-modified"].isNotNull(), mine["last-modified"].eqNullSafe(old["last-modified"]))
    outcome = (F.when(F.col("source").isNull(), "missing").when(agrees, "matched")
               .when(~agrees, "changed").otherwise("unverified"))
    new = F.map_filter(F.coalesce(mine, F.create_map().cast("map<string,string>")),
                       lambda k, _: ~k.isin(BODY_HEADERS))
    merged = F.map_concat(F.map_filter(
        F.coalesce(old, F.create_map().cast("map<string,string>")),
        lambda k, _: ~F.array_contains(F.map_keys(new), k)), new)
    valid = F.col("outcome").isin("matched", "unverified")
    return found.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "outcome",
        F.when(valid, F.col("source.record_id")).alias("source_id"),
        F.when(valid, merged).alias("headers"))
