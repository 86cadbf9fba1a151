"""Format conversations for training, with a mask of what the model is to learn.

Everything is a Spark expression. Control strings inside texts are escaped reversibly, so a formatted conversation
can be split into its turns again.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around turns. ``between`` joins texts of merged turns; ``reserved`` are more strings to escape."""

    start: str = "<|im_start|>"
    text: str = "<|im_sep|>"
    between: str = "<|im_next|>"
    end: str = "<|im_end|>"
    learn: tuple[str, ...] = ("assistant",)
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")

    def _controls(self, escaped: str) -> str:
        strings = sorted({self.start, self.text, self.between, self.end, *self.reserved}, key=lambda x: (-len(x), x))
        heads = {x[0] for x in strings}
        return "|".join(f"(?<={re.escape(h)}){escaped}(?=\\\\*(?:{'|'.join(re.escape(x[1:]) for x in strings if x[0] == h)}))"
                        for h in sorted(heads))

    def escape(self, text: F.Column) -> F.Column:
        """Put a backslash behind the first character of each control string, and one more where some are already."""
        return F.regexp_replace(text, F.lit(self._controls("")), F.lit("\\\\"))

    def unescape(self, text: F.Column) -> F.Column:
        """Take one backslash out again."""
        return F.regexp_replace(text, F.lit(self._controls("\\\\")), F.lit(""))


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per ``conv_id`` from rows ``conv_id, turn, role, text``.

    Turns are sorted by number, equal numbers by role and text; repeated rows stay. Adjacent turns of one role become one
    block. A null role or text is an empty one, and rows without ``conv_id`` form one conversation. Returns
    ``conv_id``, ``parts`` (pieces of the formatted text in order, each with ``text`` and ``learn``, true for what the
    model is to learn) and ``formatted``, the joined pieces.
    """
    t = template
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    # Numbers of the turns that open a block, and the number behind the last turn.
    opens = F.filter(F.sequence(F.lit(0), F.size("turns") - 1), lambda i: (i == 0) | (
        F.get("turns", i)["role"] != F.get("turns", i - 1)["role"]))
    chats = chats.withColumn("opens", F.concat(opens, F.array(F.size("turns"))))

    def block(at: F.Column, n: F.Column) -> F.Column:
        own = F.slice("turns", at + 1, F.get("opens", n + 1) - at)
        role = F.get("turns", at)["role"]
        learn = role.isin(*t.learn)
        head = F.struct(F.concat(F.lit(t.start), t.escape(role), F.lit(t.text)).alias("text"), F.lit(False).alias("learn"))
        texts = F.transform(own, lambda x, i: F.array(
            F.struct(F.when(i > 0, t.between).otherwise("").alias("text"), F.lit(False).alias("learn")),
            F.struct(t.escape(x["text"]).alias("text"), learn.alias("learn"))))
        tail = F.struct(F.lit(t.end).alias("text"), F.lit(False).alias("learn"))
        return F.concat(F.array(head), F.flatten(texts), F.array(tail))

    parts = F.flatten(F.transform(F.slice("opens", 1, F.size("opens") - 1), block))
    return (chats.select("conv_id", F.filter(parts, lambda p: p["text"] != "").alias("parts"))
            .withColumn("formatted", F.array_join(F.transform("parts", lambda p: p["text"]), "")))


def read_turns(formatted: F.Column, template: ChatTemplate = ChatTemplate()) -> F.Column:
    """The turns of a formatted conversation: an array of ``role, text``, merged turns apart again."""
    t = template

    def turns(block: F.Column) -> F.Column:
        sides = F.split(block, re.escape(t.text), 2)
        role = t.unescape(F.substring(F.get(sides, F.lit(0)), len(t.start) + 1, 2**31 - 1))
        return F.transform(F.split(F.get(sides, F.lit(1)), re.escape(t.between), -1),
                           lambda x: F.struct(role.alias("role"), t.unescape(x).alias("text")))

    blocks = F.split(formatted, re.escape(t.end), -1)
    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), turns))
