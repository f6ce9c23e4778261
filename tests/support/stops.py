"""Fault injection for load steps."""


def fail_at_step(step_name, after=0):
    """Return a step hook that allows the first ``after`` runs of ``step_name`` and raises OSError on later runs."""
    started_steps = []

    def hook(step):
        started_steps.append(step)
        if step == step_name and started_steps.count(step_name) > after:
            raise OSError("stopped by the test")

    return hook
