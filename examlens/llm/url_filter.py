"""Judging URLs by a list of hosts and paths, with a blocked Bloom filter before the exact join.

A listed entry covers its host, all subdomains and every path that begins with its own.  For a
URL, the parts that could equal an entry follow from the shapes that occur in the list: how many
labels its hosts have and how long its paths are.  Each part is hashed to one block of the
filter, a row of one 64-bit word, so one join on the block number drops nearly all parts that
are not listed.  The few that pass meet the list in an exact hash join, which removes the false
ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlens.llm import bloom


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path: what follows the first '://' up to '/', '?', '#' or the end, and then up to '?' or '#'.

    Both are empty for a null or a URL without '://'.  Only A-Z of the host are lower-cased.
    """
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"\A([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    return F.translate(host, upper, lower), path


def judge_urls(pages: DataFrame, listed: DataFrame, otherwise: str = "allow") -> DataFrame:
    """The verdict of the longest listed entry that covers each URL, or ``otherwise``.

    ``pages`` has page_id and url; ``listed`` has host, path and verdict.  Returns page_id, host,
    path, rule (host and path of the entry that decides, else null) and verdict, one row for each
    row of ``pages``, also for repeated rows and null ids or URLs.  Repeated entries count once;
    if they disagree, the alphabetically last verdict holds.  An empty list leaves every URL to
    ``otherwise``.  Other columns are ignored.

    The driver gets the list's size and its distinct shapes, which are bounded by the number of
    labels a host and of characters a path can have.
    """
    listed = listed.groupBy(F.concat("host", "path").alias("rule")).agg(
        F.max("verdict").alias("listed_verdict"), F.first(F.size(F.split("host", r"\."))).alias("labels"),
        F.first(F.length("path")).alias("length"))
    shapes = listed.groupBy("labels", "length").agg(F.count("*").alias("n")).collect()
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    if not shapes:
        return urls.select("*", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))
    n_blocks = min(bloom.MOST_BLOCKS, max(1, sum(s.n for s in shapes) // 6))
    filled = bloom.build(listed, "rule", n_blocks)

    parts = F.array_distinct(F.array_compact(F.array(*[
        F.when(F.length("path") >= s.length, F.concat(F.substring_index("host", ".", -s.labels), F.substring("path", 1, s.length)))
        for s in shapes])))
    # The first entry of each row's list stands for the row itself, so rows without parts stay and copies can be counted.
    tried = urls.select("*", F.posexplode(F.concat(F.array(F.lit(None).cast("string")), parts)).alias("nth", "part"))
    hits = (tried.withColumn("block", bloom.block_of(F.col("part"), n_blocks)).join(F.broadcast(filled), "block", "left")
            .where((F.col("nth") == 0) | (F.col("word").bitwiseAND(bloom.bits_of(F.col("part"))) == bloom.bits_of(F.col("part")))))
    exact = hits.join(listed.select("rule", "listed_verdict"), hits["part"] == F.col("rule"), "left")
    judged = exact.groupBy("page_id", "host", "path").agg(
        F.count_if(F.col("nth") == 0).cast("int").alias("copies"),
        F.max(F.when(F.col("rule").isNotNull(), F.struct(F.length("rule").alias("size"), "rule", "listed_verdict"))).alias("best"))
    return judged.select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                         F.coalesce("best.listed_verdict", F.lit(otherwise)).alias("verdict"),
                         F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy")).drop("copy")
