"""Replaceable outputs: each run writes a fresh folder and a pointer names the current one.

A job that "replaces the previous run's outputs" writes its new outputs into
``<base>/run-<time>-<token>/`` and, once they are complete, writes
``<base>/_CURRENT`` naming that folder.  Readers follow the pointer, so they
see either the old outputs or the new ones, never a mix, and nothing is ever
deleted: earlier runs stay on disk until whoever owns the folder removes
them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

from blotter import fs

POINTER = "_CURRENT"


def new_run(base: str) -> str:
    """A fresh run folder under ``base`` (not yet created)."""
    return f"{base.rstrip('/')}/run-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"


def mark_current(spark: SparkSession, base: str, run_path: str) -> None:
    """Make ``run_path`` the current outputs of ``base``."""
    fs.write_text(spark, f"{base.rstrip('/')}/{POINTER}", run_path.rstrip("/").rsplit("/", 1)[-1])


def current_run(spark: SparkSession, base: str) -> str | None:
    """The current run folder of ``base``, or None before the first run."""
    pointer = f"{base.rstrip('/')}/{POINTER}"
    if not fs.exists(spark, pointer):
        return None
    return f"{base.rstrip('/')}/{fs.read_text(spark, pointer).strip()}"
