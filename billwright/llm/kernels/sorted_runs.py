"""Front-coded runs of sorted strings, merged by an LCP-aware (longest common prefix) loser tree.

See Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting", 2020.
"""

import struct
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

# Entry header: byte lengths of the LCP with the previous string, the suffix and the payload.
_LENGTHS, _LENGTHS_BYTES = "<HHH", 6


@dataclass(slots=True)
class Entry:
    """A string, its payload and its LCP length (``shared``) with a smaller reference string.

    In a run or the output, the reference is the previous string. In the loser tree, it is the
    string this entry lost to.
    """

    shared: int
    string: bytes = b""
    payload: bytes = b""
    run: int = 0


def common_prefix(left: bytes, right: bytes, known: int = 0) -> int:
    """Return the common prefix length, assuming the first ``known`` bytes match."""
    end = min(len(left), len(right))
    difference = int.from_bytes(left[known:end]) ^ int.from_bytes(right[known:end])
    return end - (difference.bit_length() + 7) // 8


def encode_front_coded(entries: Iterable[tuple[bytes, bytes]]) -> bytes:
    """Serialise ascending strings and payloads, omitting the LCP with each previous string."""
    parts, previous = [], b""
    for string, payload in entries:
        lcp = common_prefix(previous, string)
        header = struct.pack(_LENGTHS, lcp, len(string) - lcp, len(payload))
        parts += header, string[lcp:], payload
        previous = string
    return b"".join(parts)


def merge_sorted_runs(runs: Sequence[bytes]) -> Iterator[Entry]:
    """Merge one or more front-coded runs, yielding entries in ascending order."""
    readers = [_decode_run(run, run_index) for run_index, run in enumerate(runs)]
    sentinel = Entry(shared=-1)
    losers = [sentinel] * len(runs)

    def build_tree(node: int) -> Entry:
        if node >= len(runs):
            return next(readers[node - len(runs)], sentinel)
        winner, losers[node] = _compare_entries(
            build_tree(2 * node), build_tree(2 * node + 1)
        )
        return winner

    winner = build_tree(1)
    while winner is not sentinel:
        yield winner
        node, winner = winner.run + len(runs), next(readers[winner.run], sentinel)
        while node := node // 2:
            winner, losers[node] = _compare_entries(winner, losers[node])


def _decode_run(run: bytes, run_index: int) -> Iterator[Entry]:
    offset, string = 0, b""
    while offset < len(run):
        lcp, suffix_len, payload_len = struct.unpack_from(_LENGTHS, run, offset)
        payload_start = offset + _LENGTHS_BYTES + suffix_len
        string = string[:lcp] + run[payload_start - suffix_len : payload_start]
        offset = payload_start + payload_len
        yield Entry(lcp, string, run[payload_start:offset], run_index)


def _compare_entries(left: Entry, right: Entry) -> tuple[Entry, Entry]:
    """Return (smaller, larger) for two entries whose LCP lengths refer to the last output string.

    The entry with the longer LCP is smaller, so no string comparison is needed. On a tie, only the
    bytes after the shared prefix are compared.
    """
    if left.shared != right.shared or left is right:
        return (left, right) if left.shared > right.shared else (right, left)
    lcp = common_prefix(left.string, right.string, left.shared)
    if left.string[lcp : lcp + 1] > right.string[lcp : lcp + 1]:
        left, right = right, left
    right.shared = lcp
    return left, right
