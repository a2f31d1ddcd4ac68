"""Chat template formatting for turns with typed content parts, using built-in Spark expressions.

A turn is rendered as ``<|turn|>role<|says|>parts<|end|>`` followed by a newline, with newlines between
its parts. Text parts are escaped and inlined. Image, audio and document parts are replaced with a
placeholder such as ``<|image|>``, and an attachment record holds the placeholder's position, URI and
expanded token count.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelmart.llm.text import let
from funnelmart.operators.joins import explode_range, join_skewed
from funnelmart.runtime import materialize

PART_SCHEMA = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
OPEN = "<|turn|>"
SAYS = "<|says|>"
CLOSE = "<|end|>\n"
TURNS_PER_SEGMENT = 512

# Matches what follows the opening bracket of a control token in this and other common chat templates.
_CONTROL_TOKEN_SUFFIX = r"(?:\||/?s>|/?INST\]|/?SYS>>)"
_MARKERS_PER_TURN = 3


def escape(text: Column) -> Column:
    """Escape control tokens by inserting a backslash after the opening bracket, even if already escaped."""
    return F.regexp_replace(text, rf"([<\[])(?=\\*+{_CONTROL_TOKEN_SUFFIX})", r"$1\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape``."""
    return F.regexp_replace(text, rf"([<\[])\\(?=\\*+{_CONTROL_TOKEN_SUFFIX})", "$1")


def text_part(text: Column) -> Column:
    """Wrap ``text`` in a ``PART_SCHEMA`` struct."""
    return F.struct(F.lit("text"), text, *[F.lit(None)] * 5).cast(PART_SCHEMA)


def _rendered_part(
    kind: str, rendered: Column, n_tokens: Column, uri: Column
) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        rendered.alias("rendered"),
        n_tokens.cast("long").alias("n_tokens"),
        uri.alias("uri"),
    )


def _ceil_units(size: Column, unit: float) -> Column:
    """Return ``ceil(size / unit)``, at least 1. A null or out-of-range size returns 1."""
    return F.when(
        size.between(0, 2**31), F.greatest(F.ceil(size / unit), F.lit(1))
    ).otherwise(1)


@dataclass(frozen=True)
class PartVisitor:
    """Renders each type of content part and computes its token count.

    Subclass it for models that use different placeholders or token counting.
    """

    bytes_per_token: int = 4
    patch_pixels: int = 28
    frame_milliseconds: int = 40
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Dispatch on the part type. A null part or null type is treated as text."""
        kind = F.coalesce(part["type"], F.lit("text"))
        return (
            F.when(kind == "text", self.visit_text(part))
            .when(kind == "image", self.visit_image(part))
            .when(kind == "audio", self.visit_audio(part))
            .when(kind == "document", self.visit_document(part))
            .otherwise(self.visit_unknown(part))
        )

    def visit_text(self, part: Column) -> Column:
        """Render escaped text with an estimated token count."""
        rendered = escape(F.coalesce(part["text"], F.lit("")))
        return _rendered_part(
            "text", rendered, self.text_tokens(rendered), F.lit(None).cast("string")
        )

    def visit_image(self, part: Column) -> Column:
        """Render an image placeholder, counting one token per square patch."""
        n_patches = _ceil_units(part["width"], self.patch_pixels) * _ceil_units(
            part["height"], self.patch_pixels
        )
        return self.placeholder("image", part, n_patches)

    def visit_audio(self, part: Column) -> Column:
        """Render an audio placeholder, counting one token per frame."""
        return self.placeholder(
            "audio",
            part,
            _ceil_units(F.round(part["seconds"] * 1000), self.frame_milliseconds),
        )

    def visit_document(self, part: Column) -> Column:
        """Render a document placeholder, counting a fixed number of tokens per page."""
        return self.placeholder(
            "document", part, _ceil_units(part["pages"], 1) * self.tokens_per_page
        )

    def visit_unknown(self, part: Column) -> Column:
        """Render a one-token placeholder so that unrecognized part types are recorded rather than dropped."""
        return self.placeholder("unknown", part, F.lit(1))

    def placeholder(self, kind: str, part: Column, n_tokens: Column) -> Column:
        """Render the placeholder for an attachment."""
        return _rendered_part(kind, F.lit(f"<|{kind}|>"), n_tokens, part["uri"])

    def text_tokens(self, text: Column) -> Column:
        """Estimate the token count from the byte length, since no tokenizer runs inside Spark's engine."""
        return F.ceil(F.octet_length(text) / self.bytes_per_token)


def _with_part_offsets(parts: Column, base_offset: Column) -> Column:
    """Add ``start`` and ``length`` fields to rendered parts, with the first part starting at ``base_offset``."""

    def add_offsets(lengths: Column) -> Column:
        def get_start(index: Column) -> Column:
            return F.aggregate(
                F.slice(lengths, 1, index),
                base_offset + index,
                lambda acc, length: acc + length,
            )

        return F.transform(
            parts,
            lambda part, index: part.withField("start", get_start(index)).withField(
                "length", lengths[index]
            ),
        )

    return let(
        F.transform(parts, lambda part: F.length(part["rendered"]).cast("long")),
        add_offsets,
    )


def _fields(parts: Column, *names: str) -> Column:
    return F.transform(
        parts, lambda part: F.struct(*(part[name].alias(name) for name in names))
    )


def _turn_body() -> Column:
    return F.array_join("parts.rendered", "\n")


def _turn_order() -> list[Column | str]:
    return ["turn", "role", _turn_body(), "parts"]


def _split_skewed_keys(turns: DataFrame, max_rows: int) -> DataFrame:
    """Split each skewed ``key`` into chunks of at most ``max_rows`` rows, with ``key.run`` increasing in turn order.

    Duplicate rows are numbered first so that range partitioning can spread them across tasks. Range
    boundaries come from sampling, so the chunk assignments are materialized before being used twice.
    """
    skewed_keys_df = (
        turns.groupBy("key").count().filter(F.col("count") > max_rows).select("key")
    )
    if skewed_keys_df.isEmpty():
        return turns
    counts_df = (
        join_skewed(turns, skewed_keys_df, ["key"], "left_semi")
        .groupBy(*turns.columns)
        .count()
    )
    order = ["key", *_turn_order(), "copy"]
    sorted_df = (
        explode_range(counts_df, F.col("count"), "copy")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
    )
    chunk_id = F.call_function("div", F.monotonically_increasing_id(), F.lit(max_rows))
    chunked_df = materialize(
        sorted_df.select(*turns.columns, chunk_id.alias("run")), "crowded-turns"
    )
    rekeyed_df = chunked_df.withColumn(
        "key", F.col("key").withField("run", F.col("run"))
    ).drop("run")
    return join_skewed(turns, skewed_keys_df, ["key"], "left_anti").unionByName(
        rekeyed_df
    )


def _number_segments(turns: DataFrame) -> DataFrame:
    """Return each ``key`` with its ``segment`` index and its conversation's ``n_segments``."""
    conversation_window = Window.partitionBy("key.conv_id")
    segment_columns = {
        "segment": F.row_number().over(conversation_window.orderBy("key")).cast("long")
        - 1,
        "n_segments": F.count("*").over(conversation_window),
    }
    return turns.select("key").distinct().withColumns(segment_columns)


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor | None = None,
    trained_role: str = "assistant",
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Apply the chat template to rows of ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of ``PART_SCHEMA``).

    Returns one row per ``conv_id`` and zero-based ``segment``, with at most ``turns_per_segment``
    turns. A typical conversation fits in one segment. A very long one is split across tasks, even if
    its turn numbers are all equal or null, and concatenating its segments in order gives the full
    text. Each row contains:

    * the conversation's ``n_segments``, and the segment's ``n_turns`` and ``text``;
    * ``loss_spans``: the ``start`` (zero-based, in code points) and ``length`` of each ``trained_role`` text part;
    * ``attachments``: the ``kind``, ``uri``, ``start``, ``length`` and ``n_tokens`` of each placeholder, in order;
    * ``expanded_tokens``: the sum of marker tokens, estimated text tokens and expanded attachment tokens.

    Null roles, text and ``parts`` are treated as empty. Null turn numbers sort last, ties are broken by
    role and content, and duplicate rows are kept. Rows with a null ``conv_id`` form a single
    conversation. Text is never truncated, other columns are ignored, and empty input produces empty
    output.
    """
    visitor = visitor or PartVisitor()
    role, parts = F.col("role"), F.col("parts")
    turn_bucket = F.coalesce(
        F.floor(F.col("turn") / turns_per_segment), F.lit(2**63 - 1)
    )
    rendered_df = turns.select(
        F.struct(
            "conv_id", turn_bucket.alias("band"), F.lit(0).cast("long").alias("run")
        ).alias("key"),
        "turn",
        F.coalesce(role, F.lit("")).alias("role"),
        F.transform(
            F.coalesce(parts, F.array()), lambda part: visitor.visit(part)
        ).alias("parts"),
    )
    segmented_df = _split_skewed_keys(rendered_df, turns_per_segment)

    header = F.concat(F.lit(OPEN), escape(role), F.lit(SAYS))
    text = F.concat(header, _turn_body(), F.lit(CLOSE))
    window = Window.partitionBy("key").orderBy(*_turn_order())
    turn_offset = F.coalesce(
        F.sum(F.length(text)).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    numbered_df = segmented_df.withColumns(
        {"place": F.row_number().over(window), "first": turn_offset + F.length(header)}
    )

    loss_parts = F.filter(
        parts, lambda part: (part["kind"] == "text") & (role == trained_role)
    )
    attachments = F.filter(parts, lambda part: part["kind"] != "text")
    turn = F.struct(
        "place",
        text.alias("text"),
        _fields(loss_parts, "start", "length").alias("loss_spans"),
        _fields(attachments, "kind", "uri", "start", "length", "n_tokens").alias(
            "attachments"
        ),
    )
    n_tokens = F.aggregate(
        parts["n_tokens"],
        visitor.text_tokens(role) + _MARKERS_PER_TURN,
        lambda acc, n: acc + n,
    )
    return (
        numbered_df.withColumn("parts", _with_part_offsets(parts, F.col("first")))
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(turn)).alias("turns"),
            F.sum(n_tokens).alias("expanded_tokens"),
        )
        .join(_number_segments(segmented_df), "key", "left")
        .select(
            "key.conv_id",
            "segment",
            "n_segments",
            F.size("turns").cast("long").alias("n_turns"),
            F.array_join("turns.text", "").alias("text"),
            F.flatten("turns.loss_spans").alias("loss_spans"),
            F.flatten("turns.attachments").alias("attachments"),
            "expanded_tokens",
        )
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an array of ``role`` and unescaped ``text`` structs. Placeholders stay in the text."""

    def parse_turn(turn: Column) -> Column:
        body = F.substring_index(F.substring_index(turn, SAYS, -1), CLOSE, 1)
        return F.struct(
            unescape(F.substring_index(turn, SAYS, 1)).alias("role"),
            unescape(body).alias("text"),
        )

    return F.transform(F.array_remove(F.split(text, rf"\Q{OPEN}\E"), ""), parse_turn)


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span, in order."""
    return F.transform(
        loss_spans,
        lambda span: unescape(F.substr(text, span["start"] + 1, span["length"])),
    )
