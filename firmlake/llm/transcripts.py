"""Recovering the turns of a chat from a plain transcript.

Every line has a hidden state: whose turn it belongs to, and whether it opens
that turn.  What can be seen of a line is a speaker marker at its start
("User:", "### Assistant"), an empty line before it and a question mark at its
end.  Markers may be missing or be part of what someone quotes, so no line is
judged alone: the Viterbi algorithm finds the likeliest sequence of states.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.llm.textbatch import map_texts, split_batch

ROLES = ("system", "user", "assistant")
NAMES = {"system": ("system", "instructions"), "user": ("user", "human", "customer", "question", "q"),
         "assistant": ("assistant", "ai", "bot", "agent", "answer", "a")}
WORD = "|".join(n for names in NAMES.values() for n in names)
MARKER = re.compile(rf"\s*(?:(?:#+\s*|\*\*)?({WORD})\s*(?:\*\*)?\s*:(?:\*\*)?|#+\s*({WORD})\s*$|<\|({WORD})\|>|\[({WORD})\])\s*", re.I)
ROLE_OF = {name: k for k, names in enumerate(NAMES.values()) for name in names}

# States 2 * role open a turn of the role, 2 * role + 1 go on with it.
STATES = 2 * len(ROLES)
# Symbols: marker (0 none, else role + 1) * 4 + empty line before * 2 + question mark.
SYMBOLS = 4 * (len(ROLES) + 1)


def first_guess() -> tuple[np.ndarray, np.ndarray]:
    """Counts of steps between states (last row: of first states) and of symbols per state, to start training from."""
    steps, seen = np.full((STATES + 1, STATES), 0.1), np.zeros((STATES, SYMBOLS))
    steps[-1, ::2] = 5, 10, 2
    follows = np.array([[0.1, 9, 1], [0.1, 1, 9], [0.1, 9, 1]])
    for role in range(len(ROLES)):
        for state in (2 * role, 2 * role + 1):
            steps[state, ::2] = follows[role] * 4
            steps[state, 2 * role + 1] = 60
        own = np.where(np.arange(4) == role + 1, 80, np.where(np.arange(4) == 0, 19, 0.5))
        seen[2 * role] = np.outer(own, np.outer([2, 3], [2, 1] if role == 1 else [4, 1]).ravel()).ravel()
        seen[2 * role + 1] = np.outer([97, 1, 1, 1], np.outer([9, 1], [6, 1]).ravel()).ravel()
    return steps, seen


def logs(steps: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.log(steps / steps.sum(axis=1, keepdims=True)), np.log(seen / seen.sum(axis=1, keepdims=True))


def read_lines(text: str) -> tuple[list[str], list[int], list[int], list[str]]:
    """The lines with something in them, the symbol of each, where its marker ends, and the empty lines before it."""
    lines, symbols, ends, gaps, empty = [], [], [], [], []
    for line in text.split("\n"):
        if not line.strip():
            empty.append(line + "\n")
            continue
        found = MARKER.match(line)
        marker = 1 + ROLE_OF[next(filter(None, found.groups())).lower()] if found else 0
        lines.append(line)
        symbols.append(marker * 4 + bool(empty) * 2 + line.rstrip().endswith("?"))
        ends.append(found.end() if found else 0)
        gaps.append("".join(empty))
        empty = []
    return lines, symbols, ends, gaps


def viterbi(symbols: list[int], steps: np.ndarray, seen: np.ndarray) -> list[int]:
    """The likeliest states; ties go to the lower state."""
    if not symbols:
        return []
    best, back = steps[-1] + seen[:, symbols[0]], []
    for symbol in symbols[1:]:
        paths = best[:, None] + steps[:-1]
        came = paths.argmax(axis=0)
        back.append(came)
        best = paths[came, np.arange(STATES)] + seen[:, symbol]
    state = int(best.argmax())
    path = [state]
    for came in reversed(back):
        path.append(state := int(came[state]))
    return path[::-1]


def turns(text: str | None, steps: np.ndarray, seen: np.ndarray) -> list[tuple[str, str]]:
    """``(role, text)`` of the transcript's turns; markers are cut where they open a turn.

    Empty lines stay inside a turn and go at its borders.
    """
    lines, symbols, ends, gaps = read_lines(text or "")
    found: list[tuple[str, list[str]]] = []
    for line, state, symbol, end, gap in zip(lines, viterbi(symbols, steps, seen), symbols, ends, gaps):
        role = ROLES[state // 2]
        opens = state % 2 == 0 or not found or found[-1][0] != role
        if opens:
            found.append((role, []))
            line = line[end:] if symbol >= 4 else line
        if line:
            found[-1][1].append(gap + line if found[-1][1] else line)
    return [(role, "\n".join(parts)) for role, parts in found]


def render(parsed: list[tuple[str, str]]) -> str:
    """The canonical form: every turn between ``<|im_start|>role`` and ``<|im_end|>``; such marks inside a turn are split."""
    return "".join(f"<|im_start|>{role}\n{text.replace('<|im_', '< |im_')}<|im_end|>\n" for role, text in parsed)


def train(transcripts: DataFrame, rounds: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The model's log-probabilities, from counting states along the likeliest paths over all transcripts.

    Each round starts from the model of the round before; the first guess stays
    in the counts with a small weight, so nothing becomes impossible.
    """
    guess = first_guess()
    model = logs(*guess)
    for _ in range(rounds):
        def count(batches: Iterator[pa.RecordBatch], steps=model[0], seen=model[1]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((STATES + 1) * STATES + STATES * SYMBOLS)
            for batch in batches:
                for part in split_batch(batch):
                    for text in part.column(0).to_pylist():
                        symbols = read_lines(text or "")[1]
                        path = viterbi(symbols, steps, seen)
                        np.add.at(total, np.array([STATES, *path[:-1]][:len(path)], dtype=int) * STATES + np.array(path, dtype=int), 1)
                        np.add.at(total, (STATES + 1) * STATES + np.array(path, dtype=int) * SYMBOLS + np.array(symbols, dtype=int), 1)
            yield pa.RecordBatch.from_pydict({"cell": np.arange(len(total)), "times": total})

        found = transcripts.select("text").mapInArrow(count, "cell long, times double") \
            .groupBy("cell").agg(F.sum("times").alias("times")).orderBy("cell").toPandas().times.to_numpy()  # one row per cell
        if len(found):
            cut = (STATES + 1) * STATES
            model = logs(found[:cut].reshape(-1, STATES) + guess[0] / 10, found[cut:].reshape(STATES, -1) + guess[1] / 10)
    return model


def parse_transcripts(transcripts: DataFrame, model: tuple[np.ndarray, np.ndarray] | None = None) -> DataFrame:
    """One row per transcript: its columns but ``text``, the ``turns`` as ``(role, text)``, and ``chat``, their canonical form.

    ``text`` holds one transcript; a NULL or empty one has no turns and an empty
    ``chat``.  Without a ``model`` one is trained on the same transcripts.
    """
    steps, seen = model or train(transcripts)
    others = [c for c in transcripts.columns if c not in ("text", "turns", "chat")]
    kinds = dict(transcripts.dtypes)

    def work(batch: pa.RecordBatch) -> dict:
        parsed = [turns(t, steps, seen) for t in batch.column(len(others)).to_pylist()]
        rows = pa.array([[{"role": r, "text": t} for r, t in p] for p in parsed],
                        pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))
        return {**dict(zip(others, batch.columns)), "turns": rows, "chat": [render(p) for p in parsed]}

    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in others), "turns array<struct<role:string,text:string>>", "chat string"])
    return map_texts(transcripts.select(*others, "text"), work, schema, [*others, "turns", "chat"])
