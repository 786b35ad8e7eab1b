"""Chat transcripts in free form, parsed into turns and written in one canonical format.

Transcripts mark speakers in many ways, and not on every turn.  A hidden Markov
model reads the lines: its states are the roles, each with a first and a further
line of a turn; it sees a line's speaker marker, how it ends and how long it is.
Viterbi decoding recovers the most likely roles, and turns are rendered from them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import pieces

ROLES = ("system", "user", "assistant")
STATES = 2 * len(ROLES)  # role * 2, and 1 more for a turn's further lines
MARKER = re.compile(r"^\s*(?:[\[(<*#>-]+\s*)?([^\W\d_]{1,12})(?:\s*[\])>*]+)?\s*[:>]\s+")
MARKERS = 64  # markers told apart; rarer ones count as unknown
TURN = "<|{role}|>\n{text}\n"


def seen(line: str) -> tuple[str, str, str]:
    """What the model sees of a line: marker word, last character's kind, length class."""
    marker = MARKER.match(line)
    end = line.rstrip()[-1:]
    return (marker[1].lower() if marker else "-", "?" if end == "?" else "." if end in (".", "!") else "other", str(min(len(line) // 80, 4)))


class TranscriptModel:
    """Log probabilities from counts of transitions and of what each state shows."""

    def __init__(self, moves: np.ndarray, shows: dict[tuple[int, str], np.ndarray]):
        self.moves = np.log((moves + 0.1) / (moves + 0.1).sum(axis=1, keepdims=True))
        totals = [sum((c for (k, _), c in shows.items() if k == part), np.zeros(STATES)) for part in range(3)]
        self.shows = {key: np.log((c + 0.1) / (totals[key[0]] + 1)) for key, c in shows.items()}
        self.unknown = [np.log(0.1 / (t + 1)) for t in totals]

    def states(self, lines: list[str]) -> list[int]:
        """The most likely state of every line."""
        best, back = self.moves[STATES], []
        for i, line in enumerate(lines):
            if i:
                paths = best[:, None] + self.moves[:STATES]
                back.append(paths.argmax(axis=0))
                best = paths.max(axis=0)
            best = best + sum(self.shows.get((part, what), self.unknown[part]) for part, what in enumerate(seen(line)))
        out = [int(best.argmax())] if lines else []
        for step in reversed(back):
            out.append(int(step[out[-1]]))
        return out[::-1]

    def turns(self, text: str) -> list[tuple[str, str]]:
        """(role, text) of each turn, without markers; blank lines only separate."""
        lines = [line for line in text.split("\n") if line.strip()]
        out: list[tuple[str, str]] = []
        for line, state in zip(lines, self.states(lines), strict=True):
            role = ROLES[state // 2]
            if state % 2 and out and out[-1][0] == role:
                out[-1] = (role, out[-1][1] + "\n" + line)
            else:
                out.append((role, MARKER.sub("", line, count=1)))
        return out


def fit_transcripts(examples: DataFrame) -> TranscriptModel:
    """Count over ``text`` and ``states``, the true state of each non-blank line.

    Tasks count on their own; only distinct counts reach the driver, those of the commonest markers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[int, int, str], int] = {}
        for piece in pieces(batches):
            for text, states in zip(piece.column("text").to_pylist(), piece.column("states").to_pylist(), strict=True):
                before = STATES
                for line, state in zip((x for x in (text or "").split("\n") if x.strip()), states or [], strict=False):
                    for part, what in (*enumerate(seen(line)), (3, str(before))):
                        counts[part, state, what] = counts.get((part, state, what), 0) + 1
                    before = state
        rows = [(*key, n) for key, n in counts.items()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=["part", "state", "what", "n"])

    found = examples.select("text", "states").mapInArrow(run, "part long, state long, what string, n long").groupBy("part", "state", "what").sum("n")
    found = found.withColumnRenamed("sum(n)", "n").persist()
    # Every change of state counts, of which there are few kinds; what lines show is limited to the commonest.
    shown = found.where("part != 3").orderBy(F.desc("n"), "part", "state", "what").limit(MARKERS * STATES)
    rows = found.where("part = 3").collect() + shown.collect()
    found.unpersist()
    moves, shows = np.zeros((STATES + 1, STATES)), {}
    for r in rows:
        if r["part"] == 3:
            moves[int(r["what"]), r["state"]] = r["n"]
        else:
            shows.setdefault((r["part"], r["what"]), np.zeros(STATES))[r["state"]] = r["n"]
    return TranscriptModel(moves, shows)


def parse_transcripts(transcripts: DataFrame, model: TranscriptModel, key: str = "conv_id") -> DataFrame:
    """``key``, ``roles`` of the turns, and the transcript in canonical form as ``chat``.

    A null, empty or blank text has no turns and an empty ``chat``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            turns = [model.turns(t or "") for t in piece.column("text").to_pylist()]
            roles = pa.array([[r for r, _ in own] for own in turns], pa.list_(pa.string()))
            chat = pa.array(["".join(TURN.format(role=r, text=t) for r, t in own) for own in turns], pa.string())
            yield pa.RecordBatch.from_arrays([piece.column(key), roles, chat], names=[key, "roles", "chat"])

    return transcripts.select(key, "text").mapInArrow(run, f"{key} long, roles array<string>, chat string")
