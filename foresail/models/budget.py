"""Time budget for training jobs."""

import time


class TimeBudget:
    """A deadline checked before starting another model or training pass. Running work is never interrupted."""

    def __init__(self, seconds: float):
        self._deadline = time.monotonic() + seconds

    @property
    def spent(self) -> bool:
        """Whether the deadline has passed, so no new work should start."""
        return time.monotonic() >= self._deadline
