"""Pin an incrementally written folder to the settings of its first run."""

import json
from dataclasses import asdict

from gistmill.settings import SENTENCE_MODEL_TABLE, Settings
from gistmill.storage.location import Location, resolve_location
from gistmill.storage.publishing import is_complete, mark_complete


def serialize_settings(settings: Settings) -> dict:
    """Convert the settings to a JSON-serializable dict.

    A sentence model is identified by its file names, which change on every save.
    """
    values = asdict(settings)
    if model_folder := values.pop("sentence_model"):
        values["sentence_model"] = (
            resolve_location(model_folder) / SENTENCE_MODEL_TABLE
        ).visible_names()
    return values


def pin_settings(folder: Location, settings: Settings, *unpinned: str) -> None:
    """Record the settings on first use and validate them afterwards, except those in `unpinned`.

    Raises:
        ValueError: if the folder was initialized with different settings.
    """
    values = serialize_settings(settings)
    pinned = json.dumps(
        {name: value for name, value in values.items() if name not in unpinned}
    )
    settings_folder = folder / "_settings"
    if not is_complete(settings_folder):
        mark_complete(settings_folder, pinned)
    elif not is_complete(settings_folder, pinned):
        raise ValueError(
            f"{folder} was started with other settings; see {settings_folder}"
        )
