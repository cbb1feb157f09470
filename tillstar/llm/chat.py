r"""Render conversations as training text that parses back to the same turns.

A conversation is written turn by turn as

    ### role: text
    </turn>

The parser starts a turn at ``### `` and ends its text at ``</turn>``, unless a
backslash stands before the mark, and it takes one backslash away from every
mark that has any. A turn is first written as it is and parsed again. If that
does not return the same role and text, every mark in the text gets one more
backslash, and the result is parsed and compared in turn. Only backslashes
directly before a mark count, and a line feed always stands between a text and
its end mark, so the escape is reversible for every text, also for one that
holds escaped marks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

HEAD, END = "### ", "</turn>"
_MARK = f"(?:{HEAD}|{END})"
#: Characters that a role name can't hold as they are, with their escapes.
_ROLE_ESCAPES = {"\\": "\\b", ":": "\\c", "#": "\\h", "<": "\\l"}


def escape(text: Column) -> Column:
    """One more backslash before every mark."""
    return F.regexp_replace(text, rf"(?<!\\)(\\*+{_MARK})", r"\\$1")


def unescape(text: Column) -> Column:
    """One backslash less before every mark that has any."""
    return F.regexp_replace(text, rf"(?<!\\)\\(\\*+{_MARK})", "$1")


def _role_name(role: Column) -> Column:
    return reduce(lambda r, e: F.replace(r, F.lit(e[0]), F.lit(e[1])), _ROLE_ESCAPES.items(), role)


def _role_of(name: Column) -> Column:
    return reduce(lambda r, e: F.replace(r, F.lit(e[1]), F.lit(e[0])), reversed(_ROLE_ESCAPES.items()), name)


def parse(formatted: Column) -> Column:
    """The turns of a rendered conversation: an array of (role, text)."""
    starts = F.split(formatted, rf"(?<!\\){HEAD}", -1)
    turn = rf"(?s)^([^:]*): (.*?)\n?(?<!\\){END}"
    return F.transform(F.slice(starts, 2, F.greatest(F.size(starts) - 1, F.lit(0))), lambda t: F.struct(
        _role_of(F.regexp_extract(t, turn, 1)).alias("role"),
        unescape(F.regexp_extract(t, turn, 2)).alias("text")))


def format_conversations(turns: DataFrame, learn_roles: tuple[str, ...] = ("assistant",),
                         conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """Render every conversation, with the spans on which a model is trained.

    Returns ``(conv_id, formatted, loss_spans)``, one row per conversation.
    ``loss_spans`` lists (start, length) in characters of ``formatted`` for the
    texts of ``learn_roles``, in order. Turns follow ``turn``, ties follow role
    and text, and repeated rows are repeated turns. Null roles and texts count
    as empty, turns without a number come first, and rows without a
    conversation id form one conversation. ``parse`` returns the source turns.
    One conversation is one value, so it has to fit a task's memory.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
                        role.alias("role"), text.alias("text"))
    name = _role_name(F.col("role"))

    def written(body: Column) -> Column:
        return F.concat(F.lit(HEAD), name, F.lit(": "), body, F.lit(f"\n{END}\n"))

    source = F.array(F.struct("role", "text"))
    plain, marked = F.col("text"), escape(F.col("text"))
    body = F.when(parse(written(plain)) == source, plain).when(parse(written(marked)) == source, marked) \
        .otherwise(F.raise_error(F.lit("a turn does not parse back to its source")).cast("string"))
    rows = rows.withColumn("body", body).withColumn("segment", written(F.col("body")))
    order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    end = F.sum(F.length("segment").cast("bigint")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    start = end - F.length("body") - len(f"\n{END}\n")
    parts = rows.select("conv", "segment", end.alias("end"), start.alias("start"),
                        F.length("body").cast("bigint").alias("length"), F.col("role").isin(*learn_roles).alias("learn"))
    whole = parts.groupBy("conv").agg(
        F.array_sort(F.collect_list(F.struct("end", "start", "length", "learn", "segment"))).alias("parts"))
    spans = F.transform(F.filter("parts", lambda p: p["learn"]), lambda p: F.struct(p["start"], p["length"]))
    return whole.select(F.col("conv").alias(conv_col),
                        F.array_join(F.col("parts.segment"), "").alias("formatted"), spans.alias("loss_spans"))


def text_under_mask(formatted: Column, loss_spans: Column) -> Column:
    """The texts that a model learns from, unescaped and joined without a separator."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
