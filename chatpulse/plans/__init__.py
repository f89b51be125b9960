"""Jobs by name, for the command line and schedulers."""

from __future__ import annotations

import inspect

from chatpulse.plans import capture, community, dashboard, moderation, rollups, scoring, streams, topic

_MODULES = (scoring, dashboard, community, rollups, moderation, capture, topic, streams)


def job_names() -> list[str]:
    """Every public job: functions of (spark, data_dir) defined in the plan modules."""
    names = []
    for module in _MODULES:
        for name, fn in vars(module).items():
            if not (inspect.isfunction(fn) and fn.__module__ == module.__name__) or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            if ([p.name for p in params[:2]] == ["spark", "data_dir"]
                    and all(p.default is not inspect.Parameter.empty for p in params[2:])
                    and inspect.signature(fn).return_annotation in ("DataFrame",)):
                names.append(name)
    return sorted(names)


def get_job(name: str):
    for module in _MODULES:
        fn = getattr(module, name, None)
        if fn is not None and name in job_names():
            return fn
    raise KeyError(f"unknown job {name!r}; known: {', '.join(job_names())}")
