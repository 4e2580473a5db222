"""Exchange clustering over a bigram count matrix (Kneser and Ney, 1993)."""

import numpy as np

from tallywatch.llm.kernels.ragged import sizes_to_offsets

# Minimum gain, in nats, required to accept a move. Smaller gains may be rounding error.
_MIN_GAIN = 1e-3


def exchange_classes(bigrams: np.ndarray, num_classes: int, sweeps: int) -> np.ndarray:
    """Iteratively assign each unit to the class that maximises the class bigram likelihood.

    ``bigrams[a, b]`` counts how often unit ``b`` follows unit ``a``. Class 0 is reserved for unit 0,
    the text boundary. Stops when the assignments converge or after ``sweeps`` passes.
    """
    bigrams = bigrams.astype(np.float64)
    counts = bigrams.sum(axis=0)
    units_by_count = 1 + np.argsort(-counts[1:], kind="stable")
    assignments = np.zeros(len(counts), np.int64)
    assignments[units_by_count] = np.minimum(np.arange(1, len(counts)), num_classes - 1)
    class_bigrams = count_class_bigrams(bigrams, assignments, num_classes)

    for _ in range(sweeps):
        prev_assignments = assignments.copy()
        for unit in units_by_count:
            current_class = assignments[unit]
            self_loops = bigrams[unit, unit]
            following = np.bincount(assignments, bigrams[unit], num_classes)
            preceding = np.bincount(assignments, bigrams[:, unit], num_classes)
            following[current_class] -= self_loops
            preceding[current_class] -= self_loops
            _add_unit_counts(
                class_bigrams, current_class, -following, -preceding, -self_loops
            )
            gains = _compute_insertion_gains(
                class_bigrams, following, preceding, self_loops, counts[unit]
            )
            best_class = 1 + gains[1:].argmax()
            assignments[unit] = (
                best_class
                if gains[best_class] > gains[current_class] + _MIN_GAIN
                else current_class
            )
            _add_unit_counts(
                class_bigrams, assignments[unit], following, preceding, self_loops
            )
        if (assignments == prev_assignments).all():
            break
    return assignments


def count_class_bigrams(
    bigrams: np.ndarray, assignments: np.ndarray, num_classes: int
) -> np.ndarray:
    """Aggregate unit bigram counts into class bigram counts."""
    membership = np.eye(num_classes)[assignments]
    return membership.T @ bigrams @ membership


def log_likelihood(class_bigrams: np.ndarray) -> float:
    """Return the class-dependent part of the training log likelihood, in nats."""
    return _x_log_x(class_bigrams).sum() - 2 * _x_log_x(class_bigrams.sum(axis=0)).sum()


def compute_move_gains(
    class_bigrams: np.ndarray,
    assignments: np.ndarray,
    contexts: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Compute the log-likelihood gain of moving each word to each class, holding other words fixed.

    ``contexts[word, 0]`` and ``contexts[word, 1]`` count the word's successors and predecessors by
    class, excluding the word itself. ``self_loops`` counts how often it follows itself.
    """
    following = contexts[:, 0]
    preceding = contexts[:, 1]
    class_counts = class_bigrams.sum(axis=0)
    word_counts = following.sum(axis=1) + self_loops
    gains = _sum_x_log_x_deltas(
        np.vstack([class_bigrams.T, class_bigrams]),
        contexts.reshape(len(assignments), -1),
    )
    unique_counts, inverse = np.unique(word_counts, return_inverse=True)
    gains -= (2 * _x_log_x_delta(class_counts, unique_counts[:, None]))[inverse]

    # The deltas above treat each count independently. Correct the cells (up to three) with multiple updates.
    is_affected = (following > 0) | (preceding > 0) | (self_loops > 0)[:, None]
    word, dst = np.divmod(np.flatnonzero(is_affected), len(class_bigrams))
    to_dst = following[word, dst]
    from_dst = preceding[word, dst]
    src = assignments[word]
    dst_dst = class_bigrams[dst, dst]
    src_dst = class_bigrams[src, dst]
    dst_src = class_bigrams[dst, src]
    from_src = preceding[word, src]
    to_src = following[word, src]
    cross_delta = _x_log_x_delta(src_dst, -to_dst) + _x_log_x_delta(dst_src, -from_dst)
    diag_delta = _x_log_x_delta(
        dst_dst + to_dst, from_dst + self_loops[word]
    ) - _x_log_x_delta(dst_dst, from_dst)
    gains[word, dst] += (
        diag_delta
        + _x_log_x_delta(src_dst + from_src, -to_dst)
        + _x_log_x_delta(dst_src + to_src, -from_dst)
        - cross_delta
    )

    words = np.arange(len(assignments))
    removal_gains = _x_log_x_delta(
        class_bigrams[assignments, assignments],
        -(following[words, assignments] + preceding[words, assignments] + self_loops),
    )
    removal_gains += np.bincount(
        word, cross_delta * (dst != src), len(assignments)
    ) - 2 * _x_log_x_delta(class_counts[assignments], -word_counts)
    gains += removal_gains[:, None]
    gains[words, assignments] = 0
    return gains


def select_best_classes(gains: np.ndarray, assignments: np.ndarray) -> np.ndarray:
    """Return each word's best class, or its current class if the gain is at most ``_MIN_GAIN``."""
    words = np.arange(len(assignments))
    best_classes = 1 + gains[:, 1:].argmax(axis=1)
    return np.where(
        gains[words, best_classes] > gains[words, assignments] + _MIN_GAIN,
        best_classes,
        assignments,
    )


def _sum_x_log_x_deltas(cells: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum ``_x_log_x_delta(cells[k], counts[row, k])`` over ``k`` for each row of ``counts``."""
    rows, columns = np.divmod(np.flatnonzero(counts > 0), len(cells))
    keys = counts[rows, columns].astype(np.int64) * len(cells) + columns
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    deltas = _x_log_x_delta(
        cells[unique_keys % len(cells)], (unique_keys // len(cells))[:, None]
    )
    sizes = np.bincount(rows, minlength=len(counts))
    order = np.argsort(-sizes)
    starts = sizes_to_offsets(sizes)[order]
    sums = np.zeros((len(counts), cells.shape[1]))
    for step in range(sizes.max()):
        num_active = np.count_nonzero(sizes > step)
        sums[:num_active] += deltas.take(inverse[starts[:num_active] + step], axis=0)
    return sums[order.argsort()]


def _x_log_x_delta(counts: np.ndarray, increment: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + increment) - _x_log_x(counts)


def _add_unit_counts(
    class_bigrams: np.ndarray,
    class_id: int,
    following: np.ndarray,
    preceding: np.ndarray,
    self_loops,
) -> None:
    class_bigrams[class_id] += following
    class_bigrams[:, class_id] += preceding
    class_bigrams[class_id, class_id] += self_loops


def _compute_insertion_gains(
    class_bigrams: np.ndarray,
    following: np.ndarray,
    preceding: np.ndarray,
    self_loops: float,
    unit_count: float,
) -> np.ndarray:
    """Compute the log-likelihood gain of inserting an unassigned unit into each class."""
    baseline = _x_log_x(class_bigrams)
    diag_counts = class_bigrams.diagonal()
    class_counts = class_bigrams.sum(axis=0) + following
    row_deltas = _x_log_x(class_bigrams + following) - baseline
    col_deltas = _x_log_x(class_bigrams + preceding[:, None]) - baseline
    diag_delta = (
        _x_log_x(diag_counts + following + preceding + self_loops) - baseline.diagonal()
    )
    off_diag_delta = (
        row_deltas.sum(axis=1)
        - row_deltas.diagonal()
        + col_deltas.sum(axis=0)
        - col_deltas.diagonal()
    )
    return (
        off_diag_delta
        + diag_delta
        - 2 * (_x_log_x(class_counts + unit_count) - _x_log_x(class_counts))
    )


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
