"""Chat records of many layouts into canonical turns, and turns into training text.

A record's layout is known by its fingerprint, a hash of its nested field
paths. Each known fingerprint selects a declarative mapping from the record's
fields to turns of role and text.

Turns are written with control strings around them. Control strings that
stand in a text are escaped, so the formatted text can be read back exactly
and no text can pass for a turn. A loss mask marks what the assistant says.

Everything is expressed in Spark SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


@dataclass
class Layout:
    """How records of one layout become turns.

    ``paths`` are the field paths of the record's variants. ``turns`` lists
    role and text path of each turn (a text of several paths is joined by an
    empty line; turns without text are left out). Records that hold a list of
    turns name it in ``items`` with the paths of role and text in an item. A
    record that is a single turn names the paths of its conversation and its
    place there.
    """

    paths: list[str]
    turns: list[tuple[str, list[str]]] = field(default_factory=list)
    items: tuple[str, str, str] | None = None
    single: tuple[str, str, str, str] | None = None


LAYOUTS = {
    "prompt": Layout(["completion, prompt"], [("user", ["$.prompt"]), ("assistant", ["$.completion"])]),
    "response": Layout(
        ["prompt, response", "prompt, response, system"],
        [("system", ["$.system"]), ("user", ["$.prompt"]), ("assistant", ["$.response"])],
    ),
    "instruction": Layout(
        ["instruction, output", "input, instruction, output"],
        [("user", ["$.instruction", "$.input"]), ("assistant", ["$.output"])],
    ),
    "messages": Layout(["messages: ARRAY<OBJECT<content, role>>"], items=("$.messages", "$.role", "$.content")),
    "from_value": Layout(["conversations: ARRAY<OBJECT<from, value>>"], items=("$.conversations", "$.from", "$.value")),
    "turn": Layout(["conv_id, role, text, turn"], single=("$.conv_id", "$.turn", "$.role", "$.text")),
}

ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

# Control strings around a turn of each role. Other roles are named between [ROLE] and [TEXT].
MARKS = {"system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("[ANS]", "</s>")}
OTHER_ROLE = ("[ROLE]", "[TEXT]", "[/ROLE]")

# A control string in a text gets a backslash after its bracket; one that has backslashes there gets one more.
CONTROL = r"/?(?:SYS|INST|ANS|ROLE|TEXT|s)[\]>]"
ESCAPE = (rf"([\[<])(\\*{CONTROL})", r"$1\\$2")
UNESCAPE = (rf"([\[<])\\(\\*{CONTROL})", "$1$2")
TURN = r"(?s)(\[SYS\]|\[INST\]|\[ANS\]|\[ROLE\])(.*?)(?:\[/SYS\]|\[/INST\]|</s>|\[/ROLE\])"

SCALAR_TYPE = r": (?!OBJECT<|ARRAY<)[A-Z_]+(?:\([0-9, ]+\))?"


def fingerprint(record: Column) -> Column:
    """Hash of the nested field paths of a variant, whatever the types of its values."""
    return F.xxhash64(F.regexp_replace(F.schema_of_variant(record), SCALAR_TYPE, ""))


def _text(record: Column, path: str) -> Column:
    return F.try_variant_get(record, path, "string")


def _role(name: Column) -> Column:
    for other, role in ROLES.items():
        name = F.when(name == other, role).otherwise(name)
    return name


def _turn(conversation: Column, place: Column, role: Column, text: Column) -> Column:
    return F.struct(
        conversation.cast("string").alias("conversation"), place.cast("long").alias("turn"), role.alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )


def _turns(layout: Layout, key: Column, record: Column) -> Column:
    if layout.single:
        conversation, place, role, text = layout.single
        return F.array(_turn(_text(record, conversation), _text(record, place), _text(record, role), _text(record, text)))
    if layout.items:
        items, role, text = layout.items
        return F.transform(
            F.try_variant_get(record, items, "array<variant>"),
            lambda item, i: _turn(key, i, _role(_text(item, role)), _text(item, text)),
        )
    made = []
    for i, (role, paths) in enumerate(layout.turns):
        parts = F.filter(F.array(*[_text(record, p) for p in paths]), lambda x: x.isNotNull() & (x != ""))
        made.append(F.when(F.size(parts) > 0, _turn(key, F.lit(i), F.lit(role), F.array_join(parts, "\n\n"))))
    return F.filter(F.array(*made), lambda x: x.isNotNull())


def canonical_turns(records: DataFrame, key: Column, record: Column, layouts: dict[str, Layout] | None = None) -> DataFrame:
    """``layout, conversation, turn, role, text`` for every turn of every record (a variant).

    ``key`` names the conversation of records that hold one whole. Missing
    texts are empty. A record of an unknown layout gives one row that has only
    its ``key``, so it can be found and mapped.
    """
    known = records.select(key.cast("string").alias("key"), record.alias("record")).withColumn("print", fingerprint(F.col("record")))
    name, turns = F.lit(None).cast("string"), F.array(_turn(F.col("key"), F.lit(None), F.lit(None).cast("string"), F.lit("")))
    for own, layout in (layouts or LAYOUTS).items():
        same = F.col("print").isin([]) | F.lit(False)
        for paths in layout.paths:
            same = same | (F.col("print") == F.xxhash64(F.lit(f"OBJECT<{paths}>")))
        name = F.when(same, F.lit(own)).otherwise(name)
        turns = F.when(same, _turns(layout, F.col("key"), F.col("record"))).otherwise(turns)
    return known.select(name.alias("layout"), F.inline(turns))


def format_turns(turns: DataFrame) -> DataFrame:
    """``conversation, formatted, loss_spans`` from rows of conversation, turn, role and text.

    Turns stand in order of ``turn``, ties by role and text. ``loss_spans``
    holds first and last + 1 character of each assistant text in
    ``formatted``. A null role is written as the role without a name.
    """
    role, text = F.coalesce("role", F.lit("")), F.regexp_replace(F.coalesce("text", F.lit("")), *map(F.lit, ESCAPE))
    start, middle, end = map(F.lit, OTHER_ROLE)
    opening, closing = F.concat(start, F.regexp_replace(role, *map(F.lit, ESCAPE)), middle), end
    for name, (before, after) in MARKS.items():
        opening, closing = F.when(role == name, before).otherwise(opening), F.when(role == name, after).otherwise(closing)
    pieces = turns.select("conversation", "turn", "role", "text", opening.alias("opening"), text.alias("escaped"), closing.alias("closing"))
    pieces = pieces.withColumn("piece", F.concat("opening", "escaped", "closing"))
    before = Window.partitionBy("conversation").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    at = F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0))
    placed = pieces.select(
        "conversation",
        F.struct(
            at.alias("at"), "piece", (at + F.length("opening")).alias("start"), (at + F.length("opening") + F.length("escaped")).alias("stop"),
            (role == "assistant").alias("loss"),
        ).alias("part"),
    )
    whole = placed.groupBy("conversation").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    return whole.select(
        "conversation",
        F.array_join(F.transform("parts", lambda p: p["piece"]), "").alias("formatted"),
        F.transform(F.filter("parts", lambda p: p["loss"]), lambda p: F.struct(p["start"].alias("start"), p["stop"].alias("stop"))).alias("loss_spans"),
    )


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, *map(F.lit, UNESCAPE))


def read_turns(formatted: Column) -> Column:
    """Turns (role, text) that a formatted text holds, in order."""

    def turn(opening: Column, content: Column) -> Column:
        named = F.split(content, r"\[TEXT\]", 2)
        role, text = unescape(F.get(named, 0)), F.get(named, 1)
        for name, (before, _) in MARKS.items():
            role, text = F.when(opening == before, name).otherwise(role), F.when(opening == before, content).otherwise(text)
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    pattern = F.lit(TURN)
    return F.zip_with(F.regexp_extract_all(formatted, pattern, F.lit(1)), F.regexp_extract_all(formatted, pattern, F.lit(2)), turn)


def masked_text(formatted: Column, spans: Column) -> Column:
    """What the assistant says, without escapes, from a formatted text and its loss spans."""
    return F.array_join(
        F.transform(spans, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), (s["stop"] - s["start"]).cast("int")))), ""
    )


def conversation_digests(turn_rows: DataFrame) -> DataFrame:
    """Digests of each conversation, read back from its formatted text.

    ``turn_rows`` has conv_id, turn, role and text. Columns: conv_id, n_turns,
    turns_sha256 (of role, line break, text and line break of each turn),
    loss_chars and loss_sha256 (of the text under the loss mask),
    formatted_chars.
    """
    record = F.to_variant_object(F.struct("conv_id", "turn", "role", "text"))
    formatted = format_turns(canonical_turns(turn_rows, F.col("conv_id"), record))
    back = formatted.select(
        F.col("conversation").cast("long").alias("conv_id"), "formatted",
        read_turns(F.col("formatted")).alias("turns"), masked_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
