"""Chat formatting: records of any known layout to turns, and turns to one text with a mask for the loss.

Chat data comes as prompts with answers, as instructions with inputs, or as
lists of messages, each under names of its own. A record's layout is told by
its fingerprint, a hash of the nested fields it fills. Each layout is declared
once, as data: which fields make a turn, and of which role. Built from Spark's
own functions only.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURNS = "array<struct<role:string,text:string>>"
START, END = "<|im_start|>", "<|im_end|>\n"
# What chat templates in common use treat as control strings, after the first character.
_CONTROLS = r"([<\[])(\\*)(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|<?/?SYS>>)"
_ESCAPED = _CONTROLS.replace(r"(\\*)", r"\\(\\*)")


@dataclass(frozen=True)
class Layout:
    """How one kind of record holds its turns.

    `turns` lists, in order, a role and the fields whose texts, joined by line
    breaks, make up its turn. For a list of messages, `messages` names the list
    and `role` and `text` its fields; `roles` gives other names of roles.
    """

    name: str
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    messages: str | None = None
    role: str = "role"
    text: str = "content"
    roles: tuple[tuple[str, str], ...] = ()

    def paths(self) -> tuple[str, ...]:
        if self.messages:
            return self.messages, f"{self.messages}[].{self.role}", f"{self.messages}[].{self.text}"
        return tuple(field for _, fields in self.turns for field in fields)


LAYOUTS = (
    Layout("messages", messages="messages"),
    Layout("exchange", messages="conversations", role="from", text="value", roles=(("human", "user"), ("gpt", "assistant"))),
    Layout("prompt", turns=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
    Layout("instruction", turns=(("user", ("instruction", "input")), ("assistant", ("output",)))),
)


def _fills(field: str) -> Callable[[Column], Column]:
    return lambda x: x[field].isNotNull()


def _fields(schema: T.StructType) -> dict[str, Column]:
    """For each nested text field of a table, and each list of messages, whether a record fills it."""
    found = {}
    for field in schema.fields:
        column = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            found[field.name] = column.isNotNull()
        elif isinstance(field.dataType, T.ArrayType) and isinstance(field.dataType.elementType, T.StructType):
            found[field.name] = column.isNotNull()
            for inner in field.dataType.elementType.fields:
                if isinstance(inner.dataType, T.StringType):
                    found[f"{field.name}[].{inner.name}"] = F.coalesce(F.exists(column, _fills(inner.name)), F.lit(False))
    return found


def fingerprint(schema: T.StructType, layouts: Sequence[Layout] = LAYOUTS) -> Column:
    """A hash of the nested fields that a record fills, of those that any layout knows."""
    fields = _fields(schema)
    known = sorted({path for layout in layouts for path in layout.paths()} & set(fields))
    return F.xxhash64(F.array_compact(F.array(*[F.when(fields[p], F.lit(p)) for p in known])) if known else F.array().cast("array<string>"))


def _fingerprints(layout: Layout, schema: T.StructType) -> list[Column]:
    """The fingerprints of records in this layout, whichever of its fields are null."""
    there = sorted(set(layout.paths()) & set(_fields(schema)))
    if layout.messages:  # Without its list a record has no messages.
        there.remove(layout.messages)
        sets = [sorted((layout.messages, *some)) for n in range(len(there) + 1) for some in combinations(there, n)]
    else:
        sets = [sorted(some) for n in range(1, len(there) + 1) for some in combinations(there, n)]
    return [F.xxhash64(F.array(*map(F.lit, s))) for s in sets]


def _turns(layout: Layout, schema: T.StructType) -> Column:
    """The turns of a record in this layout. Null texts are empty; a turn none of whose fields is there is left out."""
    there = set(_fields(schema))
    if layout.messages:
        missing = F.lit(None).cast("string")

        def turn(message: Column) -> Column:
            role, text = (message[name] if f"{layout.messages}[].{name}" in there else missing for name in (layout.role, layout.text))
            for other, usual in layout.roles:
                role = F.when(role == other, usual).otherwise(role)
            return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))

        return F.transform(F.col(f"`{layout.messages}`"), turn)
    turns = []
    for role, fields in layout.turns:
        texts = [F.col(f"`{f}`") for f in fields if f in there]
        if texts:
            filled = F.when(F.coalesce(*texts).isNotNull(), F.concat_ws("\n", *texts))
            turns.append(F.when(filled.isNotNull(), F.struct(F.lit(role).alias("role"), filled.alias("text"))))
    return F.array_compact(F.array(*turns))


def canonical_turns(records: DataFrame, id_column: str, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Each record's id with `layout`, the name of its layout, and `turns`, a list of (role, text).

    Records whose fields fit no layout, or several at once, keep their row
    with both null. Columns that no layout knows, and known names of another
    type, have no say. A null field is a missing one: a prompt without a
    response gives a single turn. Null texts of messages are empty texts, a
    null role is an empty role.
    """
    schema = records.drop(id_column).schema
    there = set(_fields(schema))
    known = [x for x in layouts if (x.messages in there if x.messages else there & set(x.paths()))]
    name, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for layout in reversed(known):
        fits = F.col("_fingerprint").isin(_fingerprints(layout, schema))
        name, turns = F.when(fits, layout.name).otherwise(name), F.when(fits, _turns(layout, schema)).otherwise(turns)
    marked = records.withColumn("_fingerprint", fingerprint(schema, layouts))
    return marked.select(F.col(f"`{id_column}`"), name.alias("layout"), turns.alias("turns"))


def gather_messages(rows: DataFrame, id_column: str = "conv_id", order_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """Conversations stored one row per turn as records with a list of `messages`.

    Turns are sorted by `order_column`, then by role and text; repeated rows
    are repeated turns. A conversation is one record, so it must fit in memory.
    """
    message = F.struct(F.col(order_column).alias("at"), F.col(role_column).alias("role"), F.col(text_column).alias("content"))
    gathered = rows.groupBy(id_column).agg(F.sort_array(F.collect_list(message)).alias("messages"))
    return gathered.select(id_column, F.transform("messages", lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content"))).alias("messages"))


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROLS, r"$1\\$2$3")


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def format_turns(turns: Column) -> Column:
    """Turns as one text: each with a start mark, its role, a line break, its text and an end mark.

    A control string inside a text, of this template or another in common
    use, gets a backslash after its first character, so that no tokenizer
    takes it for one; one that has backslashes there gets one more, so
    `read_turns` can undo it. Roles are written as in URLs.
    """
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit(START), F.url_encode(t["role"]), F.lit("\n"), _escaped(t["text"]), F.lit(END))), "")


def loss_mask(turns: Column, role: str = "assistant") -> Column:
    """For each turn of the formatted text, its length and which stretch of it counts for the loss, in code points.

    Only the texts of `role` count; its marks do not, and other turns have
    stretches of no length.
    """

    def stretch(t: Column) -> Column:
        head, text = F.char_length(F.url_encode(t["role"])) + len(START) + 1, F.char_length(_escaped(t["text"]))
        return F.struct((head + text + len(END)).alias("chars"), head.alias("start"), F.when(t["role"] == role, text).otherwise(0).alias("length"))

    return F.transform(turns, stretch)


def _blocks(formatted: Column) -> Column:
    """The formatted text cut before each start mark; the marks are left out."""
    return F.filter(F.split(formatted, START.replace("|", r"\|")), lambda block: block != "")


def read_turns(formatted: Column) -> Column:
    """The turns that `format_turns` wrote."""

    def turn(block: Column) -> Column:
        head = F.substring_index(block, "\n", 1)
        text = F.substr(block, F.char_length(head) + 2, F.char_length(block) - F.char_length(head) - 1 - len(END))
        return F.struct(F.url_decode(head).alias("role"), _unescaped(text).alias("text"))

    return F.transform(_blocks(formatted), turn)


def masked_text(formatted: Column, mask: Column) -> Column:
    """The texts that count for the loss, end to end and without escapes, cut out of the formatted text by its mask."""
    cut = F.zip_with(_blocks(formatted), mask, lambda block, m: _unescaped(F.substr(block, m["start"] + 1 - len(START), m["length"])))
    return F.array_join(cut, "")


def format_chats(records: DataFrame, id_column: str, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Each record's id with its `layout`, its turns as one text, `formatted`, and the `loss_mask` of that text.

    Records of unknown layout have nulls; a record without turns has an empty text.
    """
    told = canonical_turns(records, id_column, layouts)
    return told.select(F.col(f"`{id_column}`"), "layout", format_turns(F.col("turns")).alias("formatted"), loss_mask(F.col("turns")).alias("loss_mask"))
