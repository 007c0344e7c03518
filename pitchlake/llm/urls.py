"""URL filter: all glob rules matched at once by a bit-parallel automaton.

A glob's characters are bits of a mask; a step over one character of a URL
shifts all masks together (Shift-And). Masks longer than 64 bits take several
words. URLs are processed side by side, one character position at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlake.llm.arrowtext import text_slices
from pitchlake.llm.textkeys import LOWER, UPPER

# Hosts that name what web corpora leave out: gambling, pills, adult sites, link farms, advert servers.
BLOCKED_GLOBS = (
    "*casino**", "*poker**", "*-bets**", "*pills**", "*viagra**", "*porn**", "*xxx**",
    "*spam**", "*link-farm**", "ads.**", "*.ads.**", "ads-**", "*.ads-**", "adserver**", "*.adserver**",
)


@dataclass(frozen=True)
class SiteRule:
    """Allow or block a host with all its subdomains, where the path begins with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def globs(self) -> tuple[str, str]:
        return f"{self.name}**", f"*.{self.name}**"


class GlobAutomaton:
    """Which of many globs match a whole text. ``*`` is any run without ``/``, ``**`` any run."""

    def __init__(self, globs: Sequence[str]) -> None:
        literals: list[tuple[int, int]] = []  # (bit, byte that leads to it)
        loops: list[tuple[int, bool]] = []    # (bit, whether it also stays on a slash)
        starts, ends, bit = [], [], 0
        for glob in globs:
            starts.append(bit)
            data, at = glob.encode(), 0
            while at < len(data):
                if data[at] == 42:
                    wide = data[at + 1:at + 2] == b"*"
                    loops.append((bit, wide))
                    at += 1 + wide
                else:
                    bit += 1
                    literals.append((bit, data[at]))
                    at += 1
            ends.append(bit)
            bit += 1
        self.size = max(1, -(-bit // 64))
        self.ends = np.array(ends, np.int64)
        self.start = self._mask(starts)
        self.step = np.stack([self._mask([b for b, c in literals if c == byte]) for byte in range(256)])
        narrow, wide = self._mask([b for b, _ in loops]), self._mask([b for b, w in loops if w])
        self.stay = np.stack([wide if byte == 47 else narrow for byte in range(256)])

    def _mask(self, bits: list[int]) -> np.ndarray:
        mask = np.zeros(self.size, np.uint64)
        for b in bits:
            mask[b // 64] |= np.uint64(1 << b % 64)
        return mask

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """One row of booleans (a column per glob) for every text ``data[offsets[r]:offsets[r+1]]``."""
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        state = np.tile(self.start, (len(lengths), 1))
        begins, falling = offsets[:-1][order], -lengths[order]
        for position in range(int(lengths.max(initial=0))):
            live = int(np.searchsorted(falling, -position, "left"))
            byte = data[begins[:live] + position]
            now = state[:live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = (moved & self.step[byte]) | (now & self.stay[byte])
        found = (state[:, self.ends // 64] >> (self.ends % 64).astype(np.uint64)) & np.uint64(1)
        out = np.empty_like(found, dtype=bool)
        out[order] = found.astype(bool)
        return out


def judge_urls(
    pages: DataFrame, rules: Sequence[SiteRule], blocked: Sequence[str] = BLOCKED_GLOBS, url_col: str = "url"
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` added.

    The longest fitting site rule decides; without one, a URL is blocked if a
    glob of ``blocked`` matches its host and path, else allowed. The host is in
    lower case (A-Z). A null URL, or one without ``://``, has an empty host and
    path and is allowed. Columns of these four names are replaced.
    """
    ranked = sorted(rules, key=lambda rule: (-len(rule.name), rule.name))
    automaton = GlobAutomaton([*(g for rule in ranked for g in rule.globs), *blocked])
    names = np.array([*(rule.name for rule in ranked), None], object)
    verdicts = np.array([*(rule.verdict for rule in ranked), None], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = np.concatenate([np.zeros((0, len(automaton.ends)), bool)] + [
                automaton.matches(piece.data, piece.offsets)
                for piece in text_slices(batch.column(batch.num_columns - 1))
            ])
            by_rule = fits[:, :2 * len(ranked)].reshape(len(fits), -1, 2).any(axis=2)
            first = np.concatenate([by_rule, np.ones((len(fits), 1), bool)], axis=1).argmax(axis=1)
            other = np.where(fits[:, 2 * len(ranked):].any(axis=1), "block", "allow")
            verdict = np.where(first < len(ranked), verdicts[first], other)
            columns = [*batch.columns[:-1], pa.array(names[first], pa.string()), pa.array(verdict, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "rule", "verdict"])

    part = lambda group: F.coalesce(
        F.regexp_extract(F.col(f"`{url_col}`"), r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit("")
    )
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    rows = pages.select(*kept, F.translate(part(1), UPPER, LOWER).alias("host"), part(2).alias("path"))
    rows = rows.withColumn("rule", F.concat("host", "path"))  # the text to match; the rule takes its place
    fields = [*rows.schema[:-1], T.StructField("rule", T.StringType()), T.StructField("verdict", T.StringType())]
    return rows.mapInArrow(run, T.StructType(fields))
