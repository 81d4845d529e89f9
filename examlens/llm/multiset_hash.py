"""Fingerprints of texts as sums over their paragraphs, so that edits need no second full reading.

Every paragraph, which is what line breaks separate, is hashed to a wide vector, and a text's
fingerprint is the sum of its paragraphs' vectors, each lane modulo 2**32.  The sum does not
depend on the order of the paragraphs.  Inserting a paragraph adds its vector, deleting one
subtracts it.

The first lanes come from the paragraph's SHA-256 and tell different texts apart.  Each of the
others counts the paragraph's runs of three words, up or down by a bit of the run's hash.  The
squared difference of two fingerprints in these lanes therefore estimates in how many runs the
texts differ, which gives their likeness.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGEST_LANES, RUN_LANES = 8, 128
_TWO_LANES = 0x100000001  # sums of two lanes are kept in one long, 32 bits apart


def _wrapped(x: Column) -> Column:
    """A long modulo 2**32, as a signed integer."""
    return (F.pmod(x + F.lit(1 << 31), F.lit(1 << 32)) - F.lit(1 << 31)).cast("int")


def added(a: str | Column, b: str | Column) -> Column:
    """Fingerprint of all paragraphs of both."""
    return F.zip_with(a, b, lambda x, y: _wrapped(x.cast("long") + y))


def removed(a: str | Column, b: str | Column) -> Column:
    """Fingerprint of ``a`` without the paragraphs of ``b``."""
    return F.zip_with(a, b, lambda x, y: _wrapped(x.cast("long") - y))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Estimated share of three-word runs that two fingerprinted texts have in common, 0 to 1.

    Equal texts give 1.  The standard error is at most 0.09.
    """
    def squares(v: Column) -> Column:
        runs = F.slice(v, DIGEST_LANES + 1, RUN_LANES)
        return F.aggregate(runs, F.lit(0.0), lambda total, x: total + x.cast("double") * x)

    a, b = (F.col(v) if isinstance(v, str) else v for v in (a, b))
    both = squares(a) + squares(b)
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.coalesce(1 - F.try_divide(squares(removed(a, b)), both), F.lit(0.0))))


def as_string(vector: str | Column) -> Column:
    """A fingerprint as base64 text."""
    lanes = F.transform(vector, lambda x: F.lpad(F.hex(F.pmod(x.cast("long"), F.lit(1 << 32))), 8, "0"))
    return F.base64(F.unhex(F.array_join(lanes, "")))


def _sums(texts: DataFrame, keys: list[str]) -> DataFrame:
    """The keys, the fingerprint of the text they name and copies, the number of rows that held it.

    Rows with equal keys must hold equal texts.  Each task adds up its own runs of words before
    anything is shuffled, so a text moves as one vector, however long it is.
    """
    paragraphs = texts.select(*keys, F.posexplode(F.split("text", "\n")).alias("paragraph_no", "paragraph"))
    digest = F.sha2("paragraph", 256)
    words = F.split("paragraph", " ")
    later = [F.slice(words, n, F.greatest(F.size(words) - n + 1, F.lit(0))) for n in (2, 3)]
    digests = [f"digest_{i}" for i in range(DIGEST_LANES)]
    hashed = paragraphs.select(  # before the runs are listed, so that each paragraph is digested once
        *keys, "paragraph_no", F.arrays_zip(words, *later).alias("runs"),
        *(F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(name) for i, name in enumerate(digests))
    ).select(*keys, "paragraph_no", *digests, F.posexplode("runs").alias("run_no", "run"))
    runs = hashed.withColumn("bits_0", F.xxhash64("run")).withColumn("bits_1", F.xxhash64("bits_0"))
    is_first = F.col("run_no") == 0
    packed = [(part, shift) for part in (0, 1) for shift in range(32)]
    sums = runs.groupBy(*keys).agg(
        F.count_if(is_first & (F.col("paragraph_no") == 0)).alias("copies"), F.count("*").alias("n"),
        *(F.sum(F.when(is_first, F.col(name)).otherwise(0)).alias(name) for name in digests),
        *(F.sum(F.shiftright(f"bits_{part}", shift).bitwiseAND(F.lit(_TWO_LANES))).alias(f"ones_{part}_{shift}") for part, shift in packed))

    def once(name: str) -> Column:
        return F.expr(f"{name} div copies")

    ones = [lane for part, shift in packed for lane in (once(f"ones_{part}_{shift}").bitwiseAND(F.lit((1 << 32) - 1)),
                                                        F.shiftrightunsigned(once(f"ones_{part}_{shift}"), 32))]
    lanes = [once(name) for name in digests] + [x * 2 - once("n") for x in ones]
    return sums.select(*keys, "copies", F.array(*map(_wrapped, lanes)).alias("fingerprint"))


def _repeated(df: DataFrame) -> DataFrame:
    return df.withColumn("copies", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).drop("copies")


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint (array of integers) of every row's whole text.

    A null text counts as empty; an empty text is one empty paragraph.  Repeated rows and null ids
    give a row each; other columns are ignored; an empty table gives no rows.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.sha2("text", 256))
    return _repeated(_sums(texts, ["doc_id", "text_key"])).select("doc_id", "fingerprint")


def fingerprint_edits(edits: DataFrame) -> DataFrame:
    """Fingerprints of texts before and after an edit at their end, hashing what stays only once.

    ``edits`` has doc_id, text, kept (the number of leading code points that stay; null: all) and
    added (what follows them; null: nothing).  Returns doc_id, n_chars and text_sha256 of the old
    text, edited_sha256, fingerprint and edited_fingerprint, which are what ``fingerprints`` gives
    for the whole texts.  The paragraphs before the cut are hashed once; the edited fingerprint is
    the old one without the paragraphs that end, plus those that begin.  Odd rows are treated as
    in ``fingerprints``.
    """
    text = F.coalesce("text", F.lit(""))
    rows = edits.select("doc_id", text.alias("text"), F.coalesce("kept", F.length(text)).cast("int").alias("kept"),
                        F.coalesce("added", F.lit("")).alias("added"))
    rows = rows.withColumn("cut", F.substring("text", F.lit(1), F.col("kept"))).withColumn(
        "untouched", F.length("cut") - F.length(F.substring_index("cut", "\n", -1)))
    after = F.col("untouched") + 1
    parts = F.array(
        F.struct(F.lit("old").alias("part"), F.substring("text", after, F.length("text")).alias("text")),
        F.struct(F.lit("new").alias("part"), F.concat(F.substring("cut", after, F.length("cut")), "added").alias("text")),
        F.struct(F.lit("same").alias("part"),
                 F.when(F.col("untouched") > 0, F.substring("text", F.lit(1), F.col("untouched") - 1)).alias("text")))
    keys = ["doc_id", "kept", "n_chars", "text_sha256", "edited_sha256"]
    rows = rows.select("doc_id", "kept", F.length("text").cast("long").alias("n_chars"), F.sha2("text", 256).alias("text_sha256"),
                       F.sha2(F.concat("cut", "added"), 256).alias("edited_sha256"), parts.alias("parts"))
    sums = _sums(rows.select(*keys, F.inline("parts")).where("text IS NOT NULL"), [*keys, "part"])
    of = {part: F.max(F.when(F.col("part") == part, F.col("fingerprint"))) for part in ("old", "new", "same")}
    found = sums.groupBy(*keys).agg(F.max("copies").alias("copies"), *(column.alias(part) for part, column in of.items()))
    return _repeated(found).withColumn("fingerprint", F.coalesce(added("same", "old"), "old")).select(
        "doc_id", "n_chars", "text_sha256", "edited_sha256", "fingerprint",
        added(removed("fingerprint", "old"), "new").alias("edited_fingerprint"))
