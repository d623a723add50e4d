"""A minimal acyclic finite-state transducer that maps words to their token ids.

Each arc consumes one byte and emits ids. Ids are emitted as soon as they are unambiguous, so words
with a common prefix share their first arcs. Equivalent states are deduplicated, so words with a
common suffix share their last arcs (Mihov and Maurel, CIAA 2000).
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa

from gistmill.llm.arrays import (
    flatten_bytes,
    list_array,
    sizes_to_offsets,
    concat_ranges,
)

# The end-of-word label. Its arc emits any remaining ids.
END = 256
N_LABELS = 257

MAX_WORD_BYTES = 64


@dataclass(frozen=True)
class Lexicon:
    """A transducer stored as a table of arcs, sorted by `key` (`state * N_LABELS + label`).

    Each arc transitions to the state `target` and emits `ids`. The last state is the initial state.
    """

    arcs: pa.RecordBatch

    @classmethod
    def compile(cls, entries: Iterable[tuple[bytes, Sequence[int]]]) -> Lexicon:
        """Build a lexicon from (word, ids) pairs with distinct words of at most `MAX_WORD_BYTES`."""
        states: dict[tuple, int] = {(): 0}

        def build_state(
            group: list[tuple[bytes, tuple]], n_read: int, n_emitted: int
        ) -> int:
            arcs = []
            for byte, members in groupby(
                group, lambda entry: entry[0][n_read : n_read + 1]
            ):
                members = list(members)
                common_prefix = os.path.commonprefix([ids for _, ids in members])
                target = (
                    build_state(members, n_read + 1, len(common_prefix)) if byte else 0
                )
                arcs.append(
                    (byte[0] if byte else END, target, common_prefix[n_emitted:])
                )
            return states.setdefault(tuple(sorted(arcs)), len(states))

        build_state(sorted((word, tuple(ids)) for word, ids in entries), 0, 0)
        keys = [
            state * N_LABELS + arc[0] for arcs, state in states.items() for arc in arcs
        ]
        columns = {
            "key": pa.array(keys, pa.int64()),
            "target": pa.array([arc[1] for arcs in states for arc in arcs], pa.int32()),
            "ids": pa.array(
                [arc[2] for arcs in states for arc in arcs], pa.list_(pa.int32())
            ),
        }
        return cls(pa.record_batch(columns))

    @classmethod
    def map_file(cls, path: str) -> Lexicon:
        """Memory-map a saved lexicon. All processes on a machine share its pages."""
        return cls(pa.ipc.open_file(pa.memory_map(path)).get_batch(0))

    def save(self, stream: pa.NativeFile) -> None:
        with pa.ipc.new_file(stream, self.arcs.schema) as writer:
            writer.write_batch(self.arcs)

    @property
    def n_states(self) -> int:
        return self.arcs["key"][-1].as_py() // N_LABELS + 1 if len(self.arcs) else 1

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of known words and their token ids. Traversal is vectorized over words."""
        keys = self.arcs["key"].to_numpy()
        targets = self.arcs["target"].to_numpy()
        data, offsets = flatten_bytes(words)
        labels = np.insert(data.astype(np.int16), offsets[1:], END)
        n_steps = np.diff(offsets) + 1
        label_offsets = sizes_to_offsets(n_steps)

        path_arcs = np.full(len(labels), -1)
        positions = label_offsets[:-1]
        states = np.full(len(words), self.n_states - 1)
        while len(positions) and len(keys):
            lookup_keys = states * N_LABELS + labels[positions]
            arcs = np.minimum(keys.searchsorted(lookup_keys), len(keys) - 1)
            has_arc = keys[arcs] == lookup_keys
            path_arcs[positions[has_arc]] = arcs[has_arc]
            is_active = has_arc & (labels[positions] != END)
            positions = positions[is_active] + 1
            states = targets[arcs[is_active]].astype(np.int64)

        is_known = path_arcs[label_offsets[1:] - 1] >= 0
        emitted_ids = self.arcs["ids"].take(
            path_arcs[concat_ranges(label_offsets[:-1][is_known], n_steps[is_known])]
        )
        word_offsets = emitted_ids.offsets.to_numpy()[
            sizes_to_offsets(n_steps[is_known])
        ]
        return is_known, list_array(emitted_ids.values, word_offsets)
