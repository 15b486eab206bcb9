"""Format conversations of typed content parts as training text, with a loss mask and an attachment list."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Model tokens that one unit of an attachment expands to: an image tile, a second of audio, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 600}
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
TRAINED_ROLE = "assistant"
PARTS = "array<struct<kind:string, text:string, uri:string, units:double>>"

# What follows "<" or "[" in a control string of this template or of other common chat templates.
_CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """Put a backslash after the first character of every control string in ``text``.

    Backslashes that stand there already are kept, so ``unescape`` restores any text.
    """
    return F.regexp_replace(text, rf"([<\[])(\\*){_CONTROL}", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_CONTROL}", "$1$2")


def _segment(text: Column, trained: Column) -> Column:
    return F.struct(text.alias("text"), trained.alias("trained"))


def _visit(part: Column, trained: Column, kinds: Mapping[str, float]) -> Column:
    """Segments of one content part: a marked text, or the placeholder of an attachment."""
    untrained = F.lit(False)
    attachment = F.array(_segment(F.concat(F.lit("<|"), part["kind"], F.lit("|>")), untrained))
    text = F.array(_segment(F.lit(TEXT), untrained), _segment(escape(F.coalesce(part["text"], F.lit(""))), trained))
    return F.when(part["kind"].isin(*kinds), attachment).otherwise(text)


def format_conversations(messages: DataFrame, tokens_per_unit: Mapping[str, float] = TOKENS_PER_UNIT) -> DataFrame:
    """One row per conversation of ``messages(conv_id, turn, role, parts)``; ``parts`` has the type PARTS.

    conv_id
    segments           array of (text, trained): the formatted conversation in order; the texts
                       of the assistant, and nothing else, are marked as trained on
    attachments        array of (kind, uri, tokens), the n-th belonging to the n-th placeholder
    attachment_tokens  tokens that all placeholders expand to

    A part is an attachment if its kind is one of ``tokens_per_unit`` and text otherwise; an
    attachment without ``units`` counts as one unit. Null texts and roles are empty, null parts
    are left out, a message with null ``parts`` is an empty turn. Turns are ordered by ``turn``
    (null first), equal ones by role and content; repeated rows are repeated turns. Rows with a
    null conv_id form one conversation. Other columns are ignored.
    """
    role = F.coalesce("role", F.lit(""))
    parts = F.filter(F.coalesce(F.col("parts").cast(PARTS), F.array().cast(PARTS)), lambda p: p.isNotNull())
    costs = F.create_map(*[F.lit(x) for kind, tokens in tokens_per_unit.items() for x in (kind, float(tokens))])

    def attachment(part: Column) -> Column:
        tokens = F.ceil(F.coalesce(part["units"], F.lit(1.0)) * costs[part["kind"]]).cast("long")
        return F.struct(part["kind"].alias("kind"), part["uri"].alias("uri"), tokens.alias("tokens"))

    head = F.array(_segment(F.concat(F.lit(TURN), escape(role)), F.lit(False)))
    body = F.flatten(F.transform(parts, lambda p: _visit(p, role == TRAINED_ROLE, tokens_per_unit)))
    turns = messages.select(
        "conv_id",
        F.struct(
            F.col("turn"), role.alias("role"),
            F.concat(head, body, F.array(_segment(F.lit(END), F.lit(False)))).alias("segments"),
            F.transform(F.filter(parts, lambda p: p["kind"].isin(*tokens_per_unit)), attachment).alias("attachments"),
        ).alias("message"),
    )
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("message")).alias("messages"))
    whole = whole.select(
        "conv_id", F.flatten("messages.segments").alias("segments"), F.flatten("messages.attachments").alias("attachments")
    )
    total = F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"])
    return whole.withColumn("attachment_tokens", total)


def formatted_text(segments: str = "segments") -> Column:
    """The whole formatted conversation as one string."""
    return F.array_join(F.col(f"{segments}.text"), "")


def read_turns(formatted: Column) -> Column:
    """Turns (role, text) read back from a formatted conversation; text parts of a turn are joined."""

    def turn(source: Column) -> Column:
        fields = F.split(source, r"<\|")
        texts = F.filter(fields, lambda f: f.startswith("text|>"))
        content = F.transform(texts, lambda f: unescape(F.substring(f, len("text|>") + 1, 2**31 - 1)))
        return F.struct(unescape(fields[0]).alias("role"), F.array_join(content, "").alias("text"))

    sources = F.split(formatted, r"<\|turn\|>")
    return F.transform(F.slice(sources, 2, F.greatest(F.size(sources) - 1, F.lit(0))), turn)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read every formatted conversation back and digest it, to compare with its source.

    conv_id, n_turns
    turns_sha256       over role, newline, text, newline of each turn
    loss_chars         characters that are trained on, escapes undone
    loss_sha256        over the text that is trained on
    formatted_chars    characters of the formatted conversation
    attachment_tokens
    """
    read = formatted.select(
        "conv_id", "attachment_tokens", formatted_text().alias("whole"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["trained"]), lambda s: unescape(s["text"])), "").alias("loss"),
    ).withColumn("turns", read_turns(F.col("whole")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("whole").cast("long").alias("formatted_chars"), "attachment_tokens",
    )


def text_parts(text: str = "text") -> Column:
    """``parts`` of a message that is a single text."""
    null = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("kind"), F.col(text).cast("string").alias("text"), null.alias("uri"), null.alias("units"))).cast(PARTS)
