"""Chat formatting: conversations with typed parts become one training text each.

A message holds an ordered list of parts: text, images, audio and documents.
They are flattened in order: text is copied, every other part becomes a
placeholder, and its reference and the number of tokens that the placeholder
will expand to are recorded in the same order.

The template writes a turn as ``⟦turn⟧role⟦says⟧content⟦end⟧``. Every control
string begins with ``⟦``. Where that character stands in a text or a role, it is
written as ``⟦open⟧``, so that no text can imitate a control string and every
text can be read back unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, OPEN_TEXT = "⟦", "⟦open⟧"
TURN, SAYS, END = "⟦turn⟧", "⟦says⟧", "⟦end⟧"
ATTACHMENTS = ("image", "audio", "document")
TURN_PATTERN = f"(?s){TURN}(.*?){SAYS}(.*?){END}"

PART = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
PARTS = f"array<{PART}>"


@dataclass(frozen=True)
class Expansion:
    """How many tokens a placeholder expands to: at least one."""

    image_patch: int = 28  # pixels along the side of the square that one token covers
    audio_tokens_per_second: float = 25.0
    document_tokens_per_page: int = 1024

    def tokens(self, part: Column) -> Column:
        image = F.ceil(part["width"] / self.image_patch) * F.ceil(part["height"] / self.image_patch)
        audio = F.ceil(part["seconds"] * self.audio_tokens_per_second)
        document = part["pages"].cast("long") * self.document_tokens_per_page
        size = F.when(part["type"] == "image", image).when(part["type"] == "audio", audio).otherwise(document)
        return F.greatest(F.lit(1).cast("long"), F.coalesce(size.cast("long"), F.lit(1).cast("long")))


def text_parts(text: Column) -> Column:
    """The parts of a message that is plain text."""
    fields = F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"))
    rest = [F.lit(None).cast(t).alias(n) for n, t in
            (("uri", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))]
    return F.array(F.struct(fields["type"].alias("type"), fields["text"].alias("text"), *rest))


def escape(text: Column) -> Column:
    return F.replace(F.coalesce(text, F.lit("")), F.lit(OPEN), F.lit(OPEN_TEXT))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit(OPEN_TEXT), F.lit(OPEN))


def format_conversations(messages: DataFrame, expansion: Expansion = Expansion(), trained_role: str = "assistant") -> DataFrame:
    """One row per conversation from ``messages`` (``conv_id, turn, role, parts``).

    Returns ``conv_id``, ``formatted``, ``loss_spans`` (start from 0 and length in
    code points of each content that ``trained_role`` says) and ``attachments``
    (type, uri and tokens, in the order of the placeholders).

    Messages are ordered by turn; equal turns by role, then content; null turns
    come first. Repeated messages stay. Null roles, texts and parts count as
    empty; null ``parts`` make an empty message. A part of any other type counts
    as text. Rows with a null ``conv_id`` form one conversation. Other columns of
    ``messages`` are ignored.
    """
    is_attachment = lambda p: F.coalesce(p["type"].isin(*ATTACHMENTS), F.lit(False))
    flat = lambda p: F.when(is_attachment(p), F.concat(F.lit(OPEN), p["type"], F.lit("⟧"))).otherwise(escape(p["text"]))
    reference = lambda p: F.struct(p["type"].alias("type"), p["uri"].alias("uri"), expansion.tokens(p).alias("tokens"))
    parts = F.coalesce(F.col("parts"), F.array().cast(PARTS))
    said = messages.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.array_join(F.transform(parts, flat), "").alias("content"),
        F.transform(F.filter(parts, is_attachment), reference).alias("attachments"),
    )
    head = said.withColumn("head", F.concat(F.lit(TURN), escape(F.col("role")), F.lit(SAYS)))
    length = F.length("head") + F.length("content") + len(END)
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "content", "attachments")
    placed = head.withColumn("position", F.row_number().over(in_order)).withColumn(
        "after", F.sum(length).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    start = F.col("after") - F.length("content") - len(END)
    span = F.when(F.col("role") == trained_role, F.struct(start.cast("int").alias("start"), F.length("content").alias("length")))
    turns = F.array_sort(F.collect_list(F.struct("position", "head", "content", span.alias("span"), "attachments")))
    return placed.groupBy("conv_id").agg(turns.alias("turns")).select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["content"], F.lit(END))), "").alias("formatted"),
        F.array_compact(F.transform("turns", lambda t: t["span"])).alias("loss_spans"),
        F.flatten(F.transform("turns", lambda t: t["attachments"])).alias("attachments"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what a reader gets back from formatted conversations.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn;
    ``loss_sha256`` and ``loss_chars`` cover the texts under the loss mask alone.
    """
    roles = F.regexp_extract_all("formatted", F.lit(TURN_PATTERN), 1)
    texts = F.regexp_extract_all("formatted", F.lit(TURN_PATTERN), 2)
    turn = lambda role, text: F.concat(unescape(role), F.lit("\n"), unescape(text), F.lit("\n"))
    under_mask = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"])))
    return formatted.select(
        "conv_id", "formatted", roles.alias("roles"), texts.alias("texts"), F.array_join(under_mask, "").alias("loss_text"),
    ).select(
        "conv_id", F.size("roles").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.zip_with("roles", "texts", turn), ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format plain-text conversations (``conv_id, turn, role, text``) and read them back."""
    messages = conversations.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts"))
    return read_back(format_conversations(messages))


