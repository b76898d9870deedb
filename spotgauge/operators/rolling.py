"""Null-skipping rolling statistics over the latest polls of a series, for use in `Series.compute` tasks.

Spark recomputes a sliding frame from scratch for every row, one value at a time. Here each step is vectorized across
all frames, and the long window is built from seven short ones. Each frame is summed from oldest to newest, so results
do not depend on slice boundaries, and an outlier leaves no floating-point error behind once it exits the frame.
"""

from collections.abc import Iterator
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from spotgauge.operators.slices import Slices

SHORT_WINDOW = 24
LONG_WINDOW = 168

# Number of frames sorted per batch, small enough to fit in the CPU cache.
_FRAMES_PER_SORT = 256


class RollingFrames:
    """A trailing frame of up to `length` values per row. Statistics are null below `min_values` non-null values."""

    def __init__(
        self,
        slices: Slices,
        values: pa.Array,
        length: int = SHORT_WINDOW,
        min_values: int = 1,
    ):
        self.slices = slices
        self._values = values
        self._length = length
        self._min_values = min_values
        valid_counts = np.cumsum(
            np.append(0, values.is_valid().to_numpy(zero_copy_only=False))
        )
        self.size = (
            valid_counts[1:]
            - valid_counts[slices.places - np.minimum(slices.before, length - 1)]
        )

    @cached_property
    def total(self) -> np.ndarray:
        return sum(self._steps(0.0))

    @cached_property
    def scatter(self) -> np.ndarray:
        """The sum of squared deviations from the mean, computed with Welford's algorithm."""
        count, mean, m2 = np.zeros((3, len(self.size)))
        for values in self._steps(np.nan):
            is_valid = ~np.isnan(values)
            count += is_valid
            delta = np.where(is_valid, values - mean, 0)
            mean_increment = delta / np.maximum(count, 1)
            mean += mean_increment
            m2 += delta * (delta - mean_increment)
        return m2

    @cached_property
    def peak(self) -> np.ndarray:
        return reduce(np.maximum, self._steps(-np.inf))

    def mean(self) -> pa.Array:
        return self._where_enough(self.total / self.size)

    def std(self) -> pa.Array:
        """Return the sample standard deviation of each frame."""
        return self._where_enough(np.sqrt(self.scatter / (self.size - 1)), 2)

    def range(self) -> pa.Array:
        return self._where_enough(self.peak - reduce(np.minimum, self._steps(np.inf)))

    def median(self) -> pa.Array:
        frames = self._padded(np.inf)
        offsets = np.arange(self._length)[::-1]
        middle_indices = np.column_stack([self.size - 1, self.size]) // 2
        middle_values = []
        for start in range(0, len(frames), _FRAMES_PER_SORT):
            batch = slice(start, start + _FRAMES_PER_SORT)
            sorted_frames = np.where(
                offsets <= self.slices.before[batch, None], frames[batch], np.inf
            )
            sorted_frames.sort()
            middle_values.append(
                np.take_along_axis(sorted_frames, middle_indices[batch], axis=1)
            )
        return self._where_enough(np.vstack(middle_values).mean(axis=1))

    def _padded(self, fill_value: float) -> np.ndarray:
        """Return a view with one row per frame and nulls set to `fill_value`. Frames can cross slice boundaries."""
        values = np.append(
            np.full(self._length - 1, fill_value),
            self._values.fill_null(fill_value).to_numpy(),
        )
        return sliding_window_view(values, self._length)

    def _steps(self, fill_value: float) -> Iterator[np.ndarray]:
        """Yield the values of all frames at each position, oldest first, using `fill_value` for missing ones."""
        for offset, values in zip(
            reversed(range(self._length)), self._padded(fill_value).T
        ):
            yield np.where(offset <= self.slices.before, values, fill_value)

    def _where_enough(self, statistic: np.ndarray, min_count: int = 1) -> pa.Array:
        return pa.array(statistic, mask=self.size < max(min_count, self._min_values))


def _block_statistics(short_frames: RollingFrames, statistic: np.ndarray) -> np.ndarray:
    """Return one row of `statistic` per short frame in the long window, newest first, with 0 for empty frames."""
    offsets = np.arange(0, LONG_WINDOW, SHORT_WINDOW)[:, None]
    slices = short_frames.slices
    lagged = np.where(short_frames.size > 0, statistic, 0).take(
        slices.places - offsets, mode="clip"
    )
    return np.where(offsets <= slices.before, lagged, 0)


def long_mean(short_frames: RollingFrames, min_values: int = 1) -> pa.Array:
    """Return the mean over the long window, or null where it has fewer than `min_values` non-null values."""
    count = sum(_block_statistics(short_frames, short_frames.size))
    return pa.array(
        sum(_block_statistics(short_frames, short_frames.total)) / count,
        mask=count < min_values,
    )


def moments(
    short_frames: RollingFrames, min_values: int = 1
) -> dict[int, tuple[pa.Array, pa.Array]]:
    """Return the mean and sample standard deviation, keyed by window length. The long window requires `min_values`.

    For constant input, the mean is exactly that value and the standard deviation is exactly 0.
    """
    variance = short_frames.scatter / short_frames.size
    mean = np.where(
        variance == 0, short_frames.peak, short_frames.total / short_frames.size
    )
    std = np.sqrt(variance * short_frames.size / (short_frames.size - 1))
    counts, means, variances = (
        _block_statistics(short_frames, stat)
        for stat in (short_frames.size, mean, variance)
    )
    # Centering on one block's mean keeps the differences small, and zero for a constant series.
    center = means[(counts > 0).argmax(axis=0), short_frames.slices.places]
    deltas = np.where(counts > 0, means - center, 0)
    count = sum(counts)
    delta_sum = sum(counts * deltas)
    sum_squares = sum(counts * (variances + deltas**2))
    long_std = np.sqrt(
        np.maximum(sum_squares - delta_sum * delta_sum / count, 0) / (count - 1)
    )
    below_min = count < min_values
    return {
        SHORT_WINDOW: (
            pa.array(mean, mask=short_frames.size < 1),
            pa.array(std, mask=short_frames.size < 2),
        ),
        LONG_WINDOW: (
            pa.array(center + delta_sum / count, mask=below_min),
            pa.array(long_std, mask=below_min | (count < 2)),
        ),
    }
