"""Conversations as training text, with a mask over what the model should learn.

A conversation's rows are ordered by turn (then role and text) and rendered by a compiled
template. The text of roles and turns can't imitate the template's control strings: a
backslash is put into every ``<|``, and into every such pair that already has some, so removing one again
restores the text exactly. ``read_conversation`` does that for the default template.

A null role or text is empty. Rows with a null conversation id form one conversation, and repeated rows
are turns of their own. Rows arrive sorted and are rendered one conversation at a time, so memory
holds one conversation, which is one row of the result. Other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.template import compile_template

CHAT = """
{%- for m in messages -%}
<|im_start|>{{ m.role | name }}{{ '\\n' -}}
{%- if m.role == 'assistant' -%}
{% generation %}{{ m.text | text }}{% endgeneration %}
{%- else -%}
{{ m.text | text }}
{%- endif -%}
<|im_end|>{{ '\\n' -}}
{%- endfor -%}
"""
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)
FORMATTED = "conv_id long, n_turns long, formatted string, spans array<struct<first: long, last: long>>"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_name(name: str) -> str:
    """A role on one line."""
    return escape(name.replace("%", "%25").replace("\n", "%0A"))


def unescape_name(name: str) -> str:
    return unescape(name).replace("%0A", "\n").replace("%25", "%")


FILTERS = {"text": escape, "name": escape_name}


def read_conversation(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts from text in the default format."""
    turns, at = [], 0
    while at < len(formatted):
        match = TURN.match(formatted, at)
        if not match:
            raise ValueError(f"no turn starts at character {at}")
        turns.append((unescape_name(match[1]), unescape(match[2])))
        at = match.end()
    return turns


def format_conversations(turns: DataFrame, template: str = CHAT) -> DataFrame:
    """Per conversation: its text and the spans (code points) that its template marks as generated."""
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = compile_template(template, FILTERS)
        sorted_rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)
        for conv_id, own in groupby(sorted_rows, key=lambda row: row[0]):
            messages = [{"role": role, "text": text} for _, role, text in own]
            out = write(messages=messages)
            yield pa.RecordBatch.from_pylist([{
                "conv_id": conv_id, "n_turns": len(messages), "formatted": "".join(out.text),
                "spans": [{"first": first, "last": last} for first, last in out.spans]}], SCHEMA)

    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text") \
        .select("conv_id", "role", "text").mapInArrow(render, FORMATTED)


SCHEMA = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("formatted", pa.string()),
                    ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))])
