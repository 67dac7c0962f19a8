"""Configuration options for a full load."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LoadPolicy:
    """Full load options. The defaults are lossless; disable the first four to compare with the legacy SQL load.

    Attributes:
        backdate_first_versions: backdate a patient's or provider's first version to cover all earlier dates. Otherwise
            it starts on the load date, and earlier encounters match no version.
        null_safe_tracking: also create a new version when a tracked value changes to or from null.
        keep_unresolved: assign the Unknown key when a lookup fails. Otherwise the encounter is dropped.
        refresh_keys: on a reload, recompute every column of an existing fact. Otherwise only its five measures are
            updated, and it keeps its original dates, keys and flag.
        business_keys: identify patients by MRN and specialties by code instead of by production IDs.
            Must be the same for every load of a warehouse.
    """

    backdate_first_versions: bool = True
    null_safe_tracking: bool = True
    keep_unresolved: bool = True
    refresh_keys: bool = True
    business_keys: bool = False


DEFAULT_POLICY = LoadPolicy()

LEGACY_POLICY = LoadPolicy(
    backdate_first_versions=False,
    null_safe_tracking=False,
    keep_unresolved=False,
    refresh_keys=False,
)
"""Reproduces the legacy SQL load: inner joins, ``<>`` change detection and a measures-only upsert."""
