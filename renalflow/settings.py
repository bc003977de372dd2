"""Site configuration and its JSON loader."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from pathlib import Path

from renalflow.operators.units import UnitRules

# Machines of this brand report removed fluid in litres; all others, and the service, use mL.
DEFAULT_UNIT_RULES = UnitRules({"NIKKISO": {"uf_rate": "*1000", "total_uf": "*1000"}})


@dataclass(frozen=True)
class Settings:
    """Site settings. Callers pass database credentials separately.

    readings_per_tag: number of latest readings per tag that a monitor run sends.
    unit_rules: unit conversion factors for each machine brand.
    zone: time zone used in payloads, as an offset or a region name.
    request_size: maximum number of rows or ids per request.
    parallel_requests: maximum concurrent requests; with None, cluster size is the only limit.
        A low limit makes tasks longer, and a retried task resends all of its requests.
    service_urls: service URL for each of the jobs 'static', 'monitor' and 'cohort'.
    timeout_seconds: timeout for service requests.
    token_variable: executor environment variable holding the service's bearer token, if any.
    """

    readings_per_tag: int = 3
    unit_rules: UnitRules = DEFAULT_UNIT_RULES
    zone: str = "+08:00"
    request_size: int = 200
    parallel_requests: int | None = None
    service_urls: Mapping[str, str] = field(default_factory=dict)
    timeout_seconds: float = 100.0
    token_variable: str | None = None

    def __post_init__(self):
        for name in (
            "readings_per_tag",
            "request_size",
            "parallel_requests",
            "timeout_seconds",
        ):
            value = getattr(self, name)
            if value is not None and value <= 0:
                raise ValueError(f"{name} must be positive, not {value}")

    @classmethod
    def from_json(cls, text: str) -> "Settings":
        """Parse settings from JSON. Missing keys use defaults; unknown keys raise ValueError."""
        values = json.loads(text)
        if unknown_keys := values.keys() - {setting.name for setting in fields(cls)}:
            raise ValueError(f"unknown settings: {', '.join(sorted(unknown_keys))}")
        if "unit_rules" in values:
            values["unit_rules"] = UnitRules(values["unit_rules"])
        return cls(**values)

    @classmethod
    def load(cls, path: str | Path) -> "Settings":
        """Load settings from a JSON file on the machine that submits the job."""
        return cls.from_json(Path(path).read_text(encoding="utf-8-sig"))


DEFAULTS = Settings()
