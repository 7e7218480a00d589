"""Gives web captures that answered "not modified" the response they refer to.

A crawler that asks again for a page may get status 304 and no body. The page is then the one it got
last, so each such revisit is joined as of its time to the latest earlier full response of the same
address. The server's validators must agree, and header fields that a 304 may update are merged in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.session import default_chunks

#: Header fields of the body itself, or of one connection; a 304 never changes them.
FIXED_FIELDS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
)


def canonical_url(url: Column) -> Column:
    """One form per address: lower-case scheme and host, no default port, no fragment, a path at least."""
    plain = F.regexp_replace(F.trim(url), r"(?s)#.*", "")
    head = F.lower(F.regexp_extract(plain, r"(?s)\A([^:/?#]+://[^/?#]*)", 1))
    rest = F.substring(plain, F.length(head) + 1, F.length(plain))
    head = F.regexp_replace(F.regexp_replace(head, r"\A(http://.*):80\z", "$1"), r"\A(https://.*):443\z", "$1")
    return F.concat(head, F.when((head != "") & ~rest.startswith("/"), F.concat(F.lit("/"), rest)).otherwise(rest))


def header_fields(headers: Column) -> Column:
    """Header lines as an array of (name in lower case, value), in order; lines without a colon go."""
    lines = F.filter(F.split(F.coalesce(headers, F.lit("")), r"\r?\n"), lambda x: F.instr(x, ":") > 1)
    return F.transform(
        lines,
        lambda x: F.struct(F.lower(F.trim(F.substring_index(x, ":", 1))).alias("name"), F.trim(F.regexp_replace(x, r"(?s)\A[^:]*:", "")).alias("value")),
    )


def _value(fields: Column, name: str) -> Column:
    """The first value of a field; weak entity tags count as strong ones."""
    found = F.try_element_at(F.filter(fields, lambda x: x["name"] == name), F.lit(1))["value"]
    return F.regexp_replace(found, r"\AW/", "")


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per capture, with the response that each not-modified capture stands for.

    ``captures`` has ``record_id``, ``url``, ``captured_at``, ``status`` and ``headers`` (lines of
    text); other columns are left out. Added are ``address`` (the canonical url), ``source_id``,
    ``outcome`` and ``fields`` (name and value). The outcome is

    * ``full``: a response of its own, status 200; it is its own source;
    * ``resolved``: a 304 whose source is the latest earlier full response of the address, with that
      response's fields and, of the 304's own, those that it may update;
    * ``changed``: that response's entity tag, or without one its time of change, differs from the 304's;
    * ``unknown``: no earlier full response, or no url or time;
    * ``other``: any other status.

    At the same time, the smaller record id comes first. A busy address is no hot spot: time is cut
    into stretches, each is joined on its own, and only the last response of each is carried on.
    """
    fields = header_fields(F.col("headers"))
    rows = captures.select("record_id", "url", "captured_at", "status", canonical_url(F.col("url")).alias("address"), fields.alias("fields"))
    usable = F.col("address").isNotNull() & F.col("captured_at").isNotNull()
    seconds = F.col("captured_at").cast("timestamp").cast("double")
    cuts = rows.agg(F.percentile_approx(seconds, [i / default_chunks(captures.sparkSession) for i in range(1, default_chunks(captures.sparkSession))] or [0.5])).first()[0]
    stretch = F.aggregate(F.array(*(F.lit(x) for x in sorted(set(cuts or [])))).cast("array<double>"), F.lit(0), lambda n, x: n + (seconds > x).cast("int"))
    own = F.when(usable & (F.col("status") == 200), F.struct("record_id", "fields"))
    rows = rows.select("*", stretch.alias("stretch"), own.alias("own"), F.when(usable, F.xxhash64("address")).otherwise(F.xxhash64("record_id")).alias("spread"))

    order = Window.partitionBy("spread", "address", "stretch").orderBy("captured_at", "record_id")
    near = rows.withColumn("near", F.last("own", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1)))
    ends = rows.where("own is not null").groupBy("address", "stretch").agg(F.max_by("own", F.struct("captured_at", "record_id")).alias("end"))
    # One row per address and stretch says which response was the last one before that stretch.
    present = rows.where("status = 304").select("address", "stretch").distinct().join(ends, ["address", "stretch"], "full")
    earlier = Window.partitionBy("address").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = present.select("address", "stretch", F.last("end", ignorenulls=True).over(earlier).alias("far")).where("far is not null")
    joined = near.join(carried, ["address", "stretch"], "left")

    source = F.when(usable & (F.col("status") == 304), F.coalesce("near", "far"))
    joined = joined.withColumn("source", source)
    same = F.lit(True)
    tag, time = (F.struct(_value(F.col("fields"), n).alias("new"), _value(F.col("source.fields"), n).alias("old")) for n in ("etag", "last-modified"))
    same = F.when(tag["new"].isNotNull() & tag["old"].isNotNull(), tag["new"] == tag["old"]).when(time["new"].isNotNull() & time["old"].isNotNull(), time["new"] == time["old"]).otherwise(True)
    outcome = (
        F.when(F.col("status") == 200, "full")
        .when(F.coalesce(F.col("status") != 304, F.lit(True)), "other")
        .when(F.col("source").isNull(), "unknown")
        .when(same, "resolved")
        .otherwise("changed")
    )
    news = F.filter("fields", lambda x: ~x["name"].isin(*FIXED_FIELDS))
    kept = F.filter("source.fields", lambda x: ~F.array_contains(F.transform(news, lambda y: y["name"]), x["name"]))
    return joined.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "status", "address", "outcome",
        F.when(F.col("outcome") == "full", F.col("record_id")).when(F.col("outcome") == "resolved", F.col("source.record_id")).alias("source_id"),
        F.when(F.col("outcome") == "resolved", F.concat(kept, news)).otherwise(F.col("fields")).alias("fields"),
    )
