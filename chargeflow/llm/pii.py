"""Personal data by patterns and by bootstrapped context, in DataFrame expressions only.

Four fixed patterns give sure finds: e-mail and IP addresses, card and phone numbers.
They are the seeds. What stands before an identifier is its cue, two words or a label such
as `id:`. Cues and identifiers form a graph that is scored in turns: a cue is as good as
the mean of its identifiers, an identifier that is no seed as good as its best cue. Cues
that score high and precede enough distinct seeds then mark identifiers that no pattern
knows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.session import work_dir

# A match starts where the last one ended or where a run of its first characters starts;
# nothing further inside a run can match if its start doesn't. Possessive repeats never go back.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must hold for the pattern to be worth trying.
NEEDED = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][0-9\x20-]{14}", "phone": r"\+[0-9]"}
CUE = r"(?<![\p{L}\p{N}])((?:\p{L}{1,30}+\x20?[:=#]\x20?|\p{L}{1,30}+\x20\p{L}{1,30}+[:=#]?\x20))"
CUE_REACH = 64  # the longest cue and the character before it
# A cue, then an identifier: four digits or more among letters, digits and joining marks.
CANDIDATE = CUE + r"(?=[\w.@+-]{0,60}[0-9])([A-Za-z0-9+][\w.@+-]{2,80}[A-Za-z0-9])(?![\w@])"
DISCOVERED = "other"
TURNS = 3
LEAST_SEEDS = 3
LEAST_SCORE = 0.8
SPANS = "array<struct<start:int,end:int,value:string>>"
IN_CONTEXT = "array<struct<start:int,end:int,cue:string,value:string>>"


def matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern as (start, end, value), in code points.

    The pieces between the matches give their places.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(F.slice(F.split(text, pattern), F.lit(1), F.size(values)), values,
                       lambda before, value: F.struct(before.alias("before"), value.alias("value")))

    def place(done: Column, step: Column) -> Column:
        start = done["at"] + F.length(step["before"])
        end = start + F.length(step["value"])
        span = F.struct(start.alias("start"), end.alias("end"), step["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    return F.aggregate(steps, start, place, lambda done: done["spans"])


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def base_spans(text: Column, kind: str) -> Column:
    """The valid matches of one fixed pattern."""
    found = F.filter(matches(text, PATTERNS[kind]), lambda s: _valid(kind, s["value"]))
    return F.when(F.rlike(text, F.lit(NEEDED[kind])), found).otherwise(F.array().cast(SPANS))


def _candidates(text: Column) -> Column:
    """Identifiers in context as (start, end, cue, value)."""
    def parts(span: Column) -> Column:
        value = F.regexp_extract(span["value"], CANDIDATE, 2)
        cue = F.lower(F.regexp_extract(span["value"], CANDIDATE, 1))
        return F.struct((span["end"] - F.length(value)).alias("start"), span["end"].alias("end"), cue.alias("cue"), value.alias("value"))

    several = lambda c: F.length(F.regexp_replace(c["value"], "[^0-9]", "")) >= 4
    found = F.filter(F.transform(matches(text, CANDIDATE), parts), several)
    return F.when(F.rlike(text, F.lit(r"[0-9][\w.@+-]{0,20}[0-9]")), found).otherwise(F.array().cast(IN_CONTEXT))


def _seeds(text: Column, base: Column) -> Column:
    """Sure finds behind a cue as (start, end, cue, value); of those with one start, the longest."""
    def with_cue(span: Column) -> Column:
        reach = F.least(span["start"], F.lit(CUE_REACH))
        cue = F.lower(F.regexp_extract(F.substring(text, span["start"] - reach + 1, reach), CUE + r"\z", 1))
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), cue.alias("cue"), span["value"].alias("value"))

    longest = F.filter(base, lambda s: ~F.exists(base, lambda o: (o["start"] == s["start"]) & (o["end"] > s["end"])))
    return F.filter(F.transform(longest, with_cue), lambda s: s["cue"] != "")


def score_cues(edges: DataFrame, folder: str, turns: int = TURNS) -> DataFrame:
    """Cues with their score and their number of distinct seeds, from rows (cue, value, seed)."""
    spark = edges.sparkSession
    edges.groupBy("cue", "value").agg(F.max("seed").alias("seed")).write.parquet(f"{folder}/edges")
    graph = spark.read.parquet(f"{folder}/edges")
    scored = graph.withColumn("score", F.col("seed").cast("double"))
    for turn in range(turns):
        cues = scored.groupBy("cue").agg(F.avg("score").alias("score"), F.count_if("seed").alias("n_seeds"))
        cues.write.parquet(f"{folder}/cues-{turn}")
        cues = spark.read.parquet(f"{folder}/cues-{turn}")
        values = graph.where("NOT seed").join(cues, "cue").groupBy("value").agg(F.max("score").alias("score"))
        scored = graph.join(values, "value", "left").select(
            "cue", "value", "seed", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("score", F.lit(0.0))).alias("score"))
    return cues


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, text_hash and one span array for each kind and for `other`.

    `documents` has doc_id and text; spans are (start, end, value) in code points, end
    exclusive. A null or empty text has none. Repeated rows give repeated results; rows that
    share a doc_id but not their text are told apart by text_hash.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "personal-data")
    text = F.coalesce("text", F.lit(""))
    base = F.flatten(F.array(*PATTERNS))
    documents.select("doc_id", text.alias("text"), *[base_spans(text, k).alias(k) for k in PATTERNS]).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), *PATTERNS, _seeds(F.col("text"), base).alias("seeds"),
        _candidates(F.col("text")).alias("candidates")).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    # A candidate that starts where a seed does is that seed, or the first part of it.
    others = F.filter("candidates", lambda c: ~F.exists("seeds", lambda s: s["start"] == c["start"]))
    in_context = found.where((F.size("seeds") > 0) | (F.size("candidates") > 0)).dropDuplicates(["doc_id", "text_hash"]).select(
        "doc_id", "text_hash", base.alias("base"), F.explode(F.concat("seeds", others)).alias("c")).select("doc_id", "text_hash", "c.*", F.exists(
            "base", lambda b: (b["start"] < F.col("c.end")) & (b["end"] > F.col("c.start"))).alias("seed"))
    cues = score_cues(in_context, folder).where((F.col("score") >= LEAST_SCORE) & (F.col("n_seeds") >= LEAST_SEEDS))
    discovered = in_context.where("NOT seed").join(cues.select("cue"), "cue").groupBy(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.sort_array(F.collect_list(F.struct("start", "end", "value"))).alias(DISCOVERED))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    return found.join(discovered, same, "left").select(
        "doc_id", "text_hash", *PATTERNS, F.coalesce(DISCOVERED, F.array().cast(SPANS)).alias(DISCOVERED))


def mask_spans(text: Column, kinds: list[str]) -> Column:
    """The text with every span of the named columns replaced by its kind in brackets."""
    def marked(kind: str) -> Column:
        mark = F.lit(f"[{kind.rpartition('.')[2].upper()}]").alias("mark")
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), mark))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def write(done: Column, span: Column) -> Column:
        before = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        mark = F.when(span["start"] >= done["at"], span["mark"]).otherwise("")
        return F.struct(F.greatest(span["end"], done["at"]).alias("at"), F.concat(done["text"], before, mark).alias("text"))

    return F.aggregate(F.array_sort(F.concat(*map(marked, kinds))), start, write,
                       lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """`documents` with personal data in `text` masked; all columns and rows are kept."""
    kinds = [*PATTERNS, DISCOVERED]
    found = find_personal_data(documents).where(reduce(lambda a, b: a | b, [F.size(k) > 0 for k in kinds]))
    spans = found.dropDuplicates(["doc_id", "text_hash"]).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.struct(*kinds).alias("_spans"))
    same = documents["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(F.coalesce(documents["text"], F.lit(""))) == F.col("_hash"))
    joined = documents.join(spans, same, "left")
    masked = F.when(F.col("_id").isNull(), documents["text"]).otherwise(mask_spans(documents["text"], [f"_spans.{k}" for k in kinds]))
    return joined.select([masked.alias("text") if c == "text" else documents[c] for c in documents.columns])


def _written(kinds: list[str]) -> Column:
    def written(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    return F.array_join(F.concat(*map(written, kinds)), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every stored document."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in PATTERNS],
        F.sha2(_written(list(PATTERNS)), 256).alias("base_sha256"), _written([*PATTERNS, DISCOVERED]).alias("spans"))
