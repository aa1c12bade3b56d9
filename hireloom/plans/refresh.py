"""End-to-end refresh pipelines, from API responses to published tables. A failed step blocks downstream steps."""

import logging
import math
from datetime import datetime

from pyspark.sql import DataFrame

from hireloom.extraction.land import land_replies
from hireloom.extraction.replies import PAGE_CAP
from hireloom.loading.snapshot import load_mirror, load_raw
from hireloom.plans.star import (
    STAR_MODELS,
    BeforePublish,
    always_publish,
    build_models,
    build_star,
)
from hireloom.sources.landing_folder import LandingFolder
from hireloom.storage.files import Journal
from hireloom.storage.warehouse import RAW_TABLE, Warehouse

log = logging.getLogger(__name__)

LANDING_REPORT_TABLE = "raw.landing_report"

LOAD_STEP = "load_raw_snapshot"

# Maps each step of a resumable refresh to the relation it publishes, in execution order.
STEPS = {LOAD_STEP: RAW_TABLE, **{model.name: model.relation for model in STAR_MODELS}}


def refresh_warehouse(
    replies: DataFrame,
    landing: LandingFolder,
    warehouse: Warehouse,
    stamp: datetime,
    page_cap: int = PAGE_CAP,
) -> None:
    """Land the API responses alongside existing files, load the whole folder and build the star schema."""
    land_replies(replies, landing, warehouse.table(LANDING_REPORT_TABLE), page_cap)
    load_raw(landing.read(), warehouse, stamp)
    build_star(warehouse).raise_on_failure()


def refresh_mirror(
    replies: DataFrame,
    landing: LandingFolder,
    mirror: Warehouse,
    page_cap: int = PAGE_CAP,
) -> None:
    """Land the API responses and load the whole folder into a mirror warehouse, which has no models."""
    land_replies(replies, landing, mirror.table(LANDING_REPORT_TABLE), page_cap)
    load_mirror(landing.read(), mirror)


class ResumableRefresh:
    """A load and build that can be interrupted at any point and resumed by another process.

    Attempts are recorded in a warehouse journal, and every table or view is published with its
    ``refresh_id`` and attempt number. A step's output and completion record are therefore committed
    atomically: an interruption cannot cause a completed step to rerun or an unpublished one to be skipped.
    """

    def __init__(self, warehouse: Warehouse, refresh_id: str):
        if not refresh_id.replace("-", "").replace("_", "").isalnum():
            raise ValueError(
                f"a refresh id is made of letters, digits, '-' and '_', unlike {refresh_id!r}"
            )
        self.warehouse = warehouse
        self.refresh_id = refresh_id
        self._attempts = Journal(
            warehouse.spark, f"{warehouse.root}/_refreshes/{refresh_id}"
        )

    def finished_steps(self) -> dict[str, int]:
        """Map each step published by this refresh to its attempt number, unless its inputs have since changed."""
        inputs = {model.relation: model.inputs for model in STAR_MODELS}
        attempts: dict[str, int] = {}
        for relation in STEPS.values():
            labels = self.warehouse.labels(relation)
            max_input_attempt = max(
                (attempts.get(source, math.inf) for source in inputs.get(relation, ())),
                default=0,
            )
            if (
                labels.get("refresh") == self.refresh_id
                and labels["attempt"] >= max_input_attempt
            ):
                attempts[relation] = labels["attempt"]
        return {
            step: attempts[relation]
            for step, relation in STEPS.items()
            if relation in attempts
        }

    def run(
        self,
        landing: LandingFolder,
        stamp: datetime,
        before_publish: BeforePublish = always_publish,
    ) -> None:
        """Record a new attempt and run the pending steps."""
        finished = self.finished_steps()
        attempt = self._attempts.add({"finished_before": finished})["number"]
        log.info(
            "refresh %s, attempt %d; already finished: %s",
            self.refresh_id,
            attempt,
            list(finished),
        )
        labels = {"refresh": self.refresh_id, "attempt": attempt}
        if LOAD_STEP not in finished:
            load_raw(
                landing.read(),
                self.warehouse,
                stamp,
                labels,
                lambda _: before_publish(LOAD_STEP),
            )
        pending_models = [model for model in STAR_MODELS if model.name not in finished]
        build_models(
            self.warehouse, pending_models, labels, before_publish
        ).raise_on_failure()
