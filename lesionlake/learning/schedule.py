"""Early stopping and learning rate scheduling based on the validation loss history.

``lesionlake.operators.history`` applies the same rules to stored logs.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

# Stop early after this many consecutive epochs without an improvement in validation loss.
PATIENCE = 5


def best_epoch(losses: Sequence[float]) -> int:
    """Return the first epoch (1-based) with the lowest loss, or 0 if no loss is below infinity."""
    candidates = [
        (loss, epoch) for epoch, loss in enumerate(losses, 1) if loss < math.inf
    ]
    return min(candidates, default=(math.inf, 0))[1]


@dataclass(frozen=True)
class ReduceLROnPlateau:
    """Multiply the learning rate by ``factor`` after every ``patience`` epochs with no improvement above ``min_gain``."""

    initial_rate: float = 0.001
    factor: float = 0.2
    patience: int = 3
    min_rate: float = 0.00001
    min_gain: float = 0.0001

    def __post_init__(self) -> None:
        if not (0 < self.factor < 1 and self.min_rate > 0):
            raise ValueError(
                "The factor must lie between 0 and 1, and the lowest rate above 0"
            )

    def rates(self) -> list[float]:
        """Return the successive learning rates from ``initial_rate`` down to ``min_rate``."""
        schedule = [self.initial_rate]
        while schedule[-1] > self.min_rate:
            schedule.append(max(schedule[-1] * self.factor, self.min_rate))
        return schedule

    def rate_after(self, losses: Sequence[float]) -> float:
        """Return the learning rate for the next epoch, given the losses so far."""
        best_loss = math.inf
        n_bad_epochs = 0
        n_reductions = 0
        for loss in losses:
            best_loss, n_bad_epochs = (
                (loss, 0)
                if loss < best_loss - self.min_gain
                else (best_loss, n_bad_epochs + 1)
            )
            n_reductions += n_bad_epochs > 0 and n_bad_epochs % self.patience == 0
        schedule = self.rates()
        return schedule[min(n_reductions, len(schedule) - 1)]
