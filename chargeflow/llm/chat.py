"""Chat formatting by a grammar round trip, in DataFrame expressions only.

A turn is rendered as `<|im_start|>role`, a line end, the text, `<|im_end|>` and a
line end. The reader accepts exactly that grammar: no `<|` inside a role or a text, no
line end inside a role. Each turn is rendered as it is and read again; where the
reader does not return the source, the turn is escaped and read again; if even that does
not return the source, the job fails.

Escaping puts one more backslash between `<` and `|`, so `<|` becomes `<\\|` and
`<\\|` becomes `<\\\\|`; the reader takes one away. The map is one to one, which makes
every text recoverable, its own backslashes included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

START = "<|im_start|>"
END = "<|im_end|>"
ASSISTANT = "assistant"


def escape(text: Column) -> Column:
    """Break every `<|`, reversibly."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    role = F.replace(role, F.lit("%"), F.lit("%25"))
    return escape(F.replace(role, F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    role = F.replace(unescape(role), F.lit("%0A"), F.lit("\n"))
    return F.replace(role, F.lit("%25"), F.lit("%"))


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(f"{END}\n"))


def read_turn(turn: Column) -> Column:
    """Struct (role, text) of one rendered turn without its closing mark, or null where
    the grammar does not hold."""
    body = F.substring(turn, F.lit(len(START) + 1), F.length(turn))
    role = F.substring_index(body, "\n", 1)
    text = F.substring(body, F.length(role) + 2, F.length(body))
    valid = F.startswith(turn, F.lit(START)) & F.contains(body, F.lit("\n")) & ~F.contains(body, F.lit("<|"))
    return F.when(valid, F.struct(_unescape_role(role).alias("role"), unescape(text).alias("text")))


def read_conversation(formatted: Column) -> Column:
    """The turns, as an array of (role, text), that a formatted conversation holds."""
    turns = F.split(formatted, r"<\|im_end\|>\n")
    return F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), read_turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per `conv_id`: `formatted`, and `loss_mask`, the (start, length) code-point
    spans of the assistant texts in it.

    `turns` has conv_id, turn, role and text. Turns follow the order of `turn` (null
    first), then role and text, so repeated turn numbers and repeated rows are all kept
    in a fixed order. A null role or text counts as empty; a null conv_id is a
    conversation of its own. An empty table gives an empty table.
    """
    source = turns.select(
        "conv_id", "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )

    def returns_source(piece: Column) -> Column:
        recovered = read_conversation(piece)
        return (F.size(recovered) == 1) & F.equal_null(recovered[0], F.struct("role", "text"))

    identical = returns_source(_render(F.col("role"), F.col("text")))
    written = source.select(
        "*", identical.alias("identical"),
        F.when(identical, F.col("role")).otherwise(_escape_role(F.col("role"))).alias("role_out"),
        F.when(identical, F.col("text")).otherwise(escape(F.col("text"))).alias("text_out"),
    ).withColumn("piece", _render(F.col("role_out"), F.col("text_out"))).withColumn(
        "piece", F.when(F.col("identical") | returns_source(F.col("piece")), F.col("piece")).otherwise(
            F.raise_error(F.lit("an escaped turn does not read back as its source"))))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    text_start = (F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0))
                  + F.length("role_out") + len(START) + 1)
    placed = written.select(
        "conv_id", F.row_number().over(order).alias("place"), "piece",
        F.when(F.col("role") == ASSISTANT,
               F.struct(text_start.alias("start"), F.length("text_out").cast("long").alias("length"))).alias("span"),
    )
    pieces = F.sort_array(F.collect_list(F.struct("place", "piece", "span")))
    return placed.groupBy("conv_id").agg(pieces.alias("pieces")).select(
        "conv_id",
        F.array_join(F.transform("pieces", lambda p: p["piece"]), "").alias("formatted"),
        F.filter(F.transform("pieces", lambda p: p["span"]), lambda s: s.isNotNull()).alias("loss_mask"),
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of what the formatted conversations say, read back
    from `formatted` and `loss_mask` alone."""
    turns = read_conversation(F.col("formatted"))
    said = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join(F.transform(
        "loss_mask",
        lambda s: unescape(F.substring("formatted", (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
    return formatted.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Format the conversations stored under `folder`, with their loss masks."""
    return format_conversations(spark.read.parquet(f"{folder}/conversations.parquet"))
