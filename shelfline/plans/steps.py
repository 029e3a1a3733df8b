"""Named steps of a run, so an operator can stop a run after a given step.

Stopping is how a scheduled load is paused for maintenance, and how its restart
logic is exercised: a restarted run must reach the same end state as one that was
never stopped.
"""

from __future__ import annotations


class RunStopped(RuntimeError):
    """Raised when a run is asked to stop after a given step."""


def step_done(step: str, stop_after: str | None) -> None:
    """Marks ``step`` finished; stops the run here if asked to."""
    if stop_after == step:
        raise RunStopped(step)
