"""Chat formatting of conversations with typed content parts.

A turn holds an ordered list of parts: text, images, audio and documents.
Formatting flattens each part in turn.  Text is escaped, so that nothing in
it can pass for a control string of the template or of other common
templates; any other part becomes a placeholder, and what it stands for goes
to a list of attachments, in the order of the placeholders, with the number
of tokens that a model expands it to.

A formatted conversation is a list of segments.  Joined, they are the
training text; those marked ``loss`` are what a model learns to write.

Turns are ordered by number; turns with equal numbers by role, then content.
Repeated rows stay, each as a turn.  A null role or text counts as empty, a
null part as an empty text, and a null number comes first.  An empty table
gives no conversations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>"
#: What text must not contain as it stands: the start of this template's marks, and marks of other templates.
CONTROL = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

PART = "struct<kind:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
ATTACHMENTS = ("image", "audio", "document")  # parts of any other kind become <|file|>
PATCH = 14  # pixels on the side of an image patch, one token each
AUDIO_TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 1024


def escape(text: Column) -> Column:
    """``text`` without control strings; :func:`unescape` restores it exactly.

    Backslashes are doubled, and one is put after the first character of each
    control string.  So a single backslash there always marks an escape.
    """
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(c[0] + "\\" + c[1:])), CONTROL, doubled)


def unescape(text: Column) -> Column:
    plain = reduce(lambda t, c: F.replace(t, F.lit(c[0] + "\\" + c[1:]), F.lit(c)), CONTROL, text)
    return F.replace(plain, F.lit("\\\\"), F.lit("\\"))


def text_part(text: Column) -> Column:
    """A list of parts that holds just ``text``."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), *_nulls()).cast(PART))


def _nulls() -> list[Column]:
    return [F.lit(None).alias(x) for x in ("uri", "width", "height", "seconds", "pages")]


def _is_text(part: Column) -> Column:
    return F.coalesce(part["kind"], F.lit("text")) == "text"


def _flattened(part: Column) -> Column:
    """What stands for one part in the formatted text."""
    known = F.when(part["kind"].isin(*ATTACHMENTS), part["kind"]).otherwise("file")
    return F.when(_is_text(part), escape(F.coalesce(part["text"], F.lit("")))).otherwise(F.concat(F.lit("<|"), known, F.lit("|>")))


def _tokens(part: Column) -> Column:
    """Tokens that the placeholder of an attachment expands to, one at least."""
    patches = F.ceil(part["width"] / PATCH) * F.ceil(part["height"] / PATCH)
    by_kind = (
        F.when(part["kind"] == "image", patches)
        .when(part["kind"] == "audio", F.ceil(part["seconds"] * AUDIO_TOKENS_PER_SECOND))
        .when(part["kind"] == "document", part["pages"].cast("long") * TOKENS_PER_PAGE)
    )
    return F.greatest(F.coalesce(by_kind, F.lit(1)), F.lit(1)).cast("long")


def format_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", parts: str = "parts"
) -> DataFrame:
    """One row a conversation: ``segments``, ``attachments`` and ``attachment_tokens``.

    Segments are structs of ``text`` and ``loss``; each turn gives a head with
    the role, its body, which has loss if an assistant wrote it, and an end
    mark.  Attachments are structs of ``kind``, ``uri`` and ``tokens``.
    """
    who = F.coalesce(F.col(role), F.lit(""))
    items = F.coalesce(F.col(parts), F.array().cast(f"array<{PART}>"))
    row = F.struct(
        F.col(turn).alias("turn"),
        who.alias("role"),
        F.array_join(F.transform(items, _flattened), "").alias("body"),
        F.transform(
            F.filter(items, lambda p: ~_is_text(p)),
            lambda p: F.struct(p["kind"].alias("kind"), p["uri"].alias("uri"), _tokens(p).alias("tokens")),
        ).alias("attachments"),
    )
    grouped = turns.groupBy(conversation).agg(F.sort_array(F.collect_list(row)).alias("__turns"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(
        F.transform(
            "__turns",
            lambda t: F.array(
                segment(F.concat(F.lit(TURN), escape(t["role"]), F.lit(BODY)), F.lit(False)),
                segment(t["body"], t["role"] == "assistant"),
                segment(F.lit(END), F.lit(False)),
            ),
        )
    )
    attachments = F.flatten(F.transform("__turns", lambda t: t["attachments"]))
    return grouped.select(conversation, segments.alias("segments"), attachments.alias("attachments")).withColumn(
        "attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"])
    )


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as structs of ``role`` and ``text``.

    Only unescaped marks count, so this gives back exactly what went in.
    Attachments appear in ``text`` as their placeholders.
    """
    literal = lambda mark: mark.replace("|", r"\|")
    turns = F.filter(F.split(formatted, literal(TURN)), lambda _, i: i > 0)

    def parse(t: Column) -> Column:
        halves = F.split(F.replace(t, F.lit(END), F.lit("")), literal(BODY))
        return F.struct(unescape(F.get(halves, 0)).alias("role"), unescape(F.get(halves, 1)).alias("text"))

    return F.transform(turns, parse)


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def digests(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Per conversation, what can be read back from its formatted text, to compare with the source."""
    text = formatted.select(conversation, formatted_text(F.col("segments")).alias("__text"), loss_text(F.col("segments")).alias("__loss"))
    read = text.withColumn("__turns", parse_turns(F.col("__text")))
    whole = F.array_join(F.transform("__turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        conversation,
        F.size("__turns").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.length("__loss").cast("long").alias("loss_chars"),
        F.sha2("__loss", 256).alias("loss_sha256"),
        F.length("__text").cast("long").alias("formatted_chars"),
    )
