"""Find all maximal-scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from collections.abc import Iterable


def find_maximal_segments(scores: Iterable[float]) -> list[tuple[int, int, float]]:
    """Return ``(start, end, total)`` for the highest-scoring segment and, recursively, those to its left and right.

    Each segment has a positive total greater than that of any proper subsegment. Results are ordered by position.
    """
    # Each candidate: start, end, prefix sums at start and end, and index of the nearest one with a lower starting sum.
    candidates: list[tuple[int, int, float, float, int]] = []
    prefix_sum = 0.0
    for index, score in enumerate(scores):
        start, start_sum, prefix_sum = index, prefix_sum, prefix_sum + score
        if score <= 0:
            continue
        predecessor = len(candidates) - 1
        while True:
            while predecessor >= 0 and candidates[predecessor][2] >= start_sum:
                predecessor = candidates[predecessor][4]
            if predecessor < 0 or candidates[predecessor][3] >= prefix_sum:
                break
            start, _, start_sum, _, next_predecessor = candidates[predecessor]
            del candidates[predecessor:]
            predecessor = next_predecessor
        candidates.append((start, index + 1, start_sum, prefix_sum, predecessor))
    return [
        (start, end, end_sum - start_sum)
        for start, end, start_sum, end_sum, _ in candidates
    ]
