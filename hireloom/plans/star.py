"""Transform job that builds the full star schema, or one model and its downstream models."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame

from hireloom.errors import JobFailed
from hireloom.models import dimensions, facts, staging, views
from hireloom.session import run_concurrently
from hireloom.storage.table import Labels
from hireloom.storage.warehouse import BUILT_FROM, RAW_TABLE, Warehouse

log = logging.getLogger(__name__)

# Hook called with the step name once its output is ready but not yet published. Raise to abort the step.
BeforePublish = Callable[[str], None]


def always_publish(step: str) -> None:
    """Default no-op ``BeforePublish`` hook."""


@dataclass(frozen=True)
class Model(ABC):
    """A relation named ``<schema>.<name>`` and its input tables."""

    relation: str
    inputs: tuple[str, ...]

    @property
    def schema(self) -> str:
        return self.relation.partition(".")[0]

    @property
    def name(self) -> str:
        return self.relation.partition(".")[2]

    def sources(self, warehouse: Warehouse) -> dict[str, int]:
        """Return the current version number of each input."""
        return {
            relation: warehouse.version_of(relation).number for relation in self.inputs
        }

    @abstractmethod
    def build(
        self, warehouse: Warehouse, labels: Labels | None, before_publish: BeforePublish
    ) -> None:
        """Build and publish the model from the current versions of its inputs."""

    @abstractmethod
    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the latest published version of the model."""


@dataclass(frozen=True)
class TableModel(Model):
    transform: Callable[..., DataFrame]
    # Optional smaller substitute for the model's single input. It must produce the same result.
    reduced_input: DataFrame | None = None
    materialization = "table"

    def build(
        self, warehouse: Warehouse, labels: Labels | None, before_publish: BeforePublish
    ) -> None:
        input_dfs = (
            map(warehouse.read_table, self.inputs)
            if self.reduced_input is None
            else [self.reduced_input]
        )
        output_df = self.transform(*input_dfs)
        warehouse.table(self.relation).replace(
            output_df, lambda _: before_publish(self.name), labels=labels
        )
        warehouse.register_table(self.relation)

    def read(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.read_table(self.relation)


@dataclass(frozen=True)
class ViewModel(Model):
    sql: str
    materialization = "view"

    def build(
        self, warehouse: Warehouse, labels: Labels | None, before_publish: BeforePublish
    ) -> None:
        before_publish(self.name)
        tables = {relation.partition(".")[2]: relation for relation in self.inputs}
        warehouse.publish_view(self.relation, self.sql, tables, labels)

    def read(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.read_view(self.relation)


STAGING = "staging.stage_postings"
ROLES = "dimensions.dim_roles"
LOCATIONS = "dimensions.dim_location"
DATES = "dimensions.dim_dates"
FACT = "facts.fact_postings"
SALARY_BY_ROLE = "marts.average_salary_by_role"
SALARY_BY_LOCATION = "marts.average_salary_by_location"

# Listed in dependency order. Models in the same schema never depend on each other.
STAR_MODELS = (
    TableModel(STAGING, (RAW_TABLE,), staging.staged_postings),
    TableModel(ROLES, (STAGING,), dimensions.role_dimension),
    TableModel(LOCATIONS, (STAGING,), dimensions.location_dimension),
    TableModel(DATES, (STAGING,), dimensions.date_dimension),
    TableModel(FACT, (STAGING, ROLES, LOCATIONS, DATES), facts.postings_fact),
    ViewModel(SALARY_BY_ROLE, (FACT, ROLES), views.AVERAGE_SALARY_BY_ROLE),
    ViewModel(
        SALARY_BY_LOCATION, (FACT, ROLES, LOCATIONS), views.AVERAGE_SALARY_BY_LOCATION
    ),
)

# When built together, these dimensions share a single scan of the staging table.
_SHARED_SCAN_DIMENSIONS = [ROLES, LOCATIONS, DATES]


@dataclass
class BuildReport:
    """Build outcome of each requested model, by model name."""

    built: list[str] = field(default_factory=list)
    failed: dict[str, Exception] = field(default_factory=dict)
    skipped: list[str] = field(default_factory=list)

    def raise_on_failure(self) -> "BuildReport":
        for name, error in self.failed.items():
            raise JobFailed(
                f"model {name} failed ({error}); skipped: {', '.join(self.skipped) or 'none'}"
            ) from error
        return self


def get_model(name: str, models: Sequence[Model]) -> Model:
    for model in models:
        if model.name == name:
            return model
    raise JobFailed(
        f"unknown model {name!r}; choose from {', '.join(model.name for model in models)}"
    )


def get_downstream_models(
    name: str, models: Sequence[Model] = STAR_MODELS
) -> list[Model]:
    """Return the named model and its downstream models in dependency order, or all models if ``name`` is empty."""
    if not name:
        return list(models)
    selected = [get_model(name, models)]
    for model in models:
        if _depends_on_any(model, selected):
            selected.append(model)
    return selected


def build_star(warehouse: Warehouse, select: str = "stage_postings") -> BuildReport:
    """Rebuild one model and everything downstream of it. Other models are read as stored."""
    return build_models(warehouse, get_downstream_models(select))


def finish_build(warehouse: Warehouse) -> BuildReport:
    """Build only the models that are missing or stale because an upstream table has been replaced."""
    stale: list[Model] = []
    for model in STAR_MODELS:
        if _depends_on_any(model, stale) or warehouse.labels(model.relation).get(
            BUILT_FROM
        ) != model.sources(warehouse):
            stale.append(model)
    return build_models(warehouse, stale)


def build_models(
    warehouse: Warehouse,
    models: Sequence[Model],
    labels: Labels | None = None,
    before_publish: BeforePublish = always_publish,
) -> BuildReport:
    """Build the models one schema at a time. Models downstream of a failure are skipped and left unchanged."""
    report = BuildReport()
    failed_or_skipped: list[Model] = []

    def try_build(model: Model) -> None:
        if _depends_on_any(model, failed_or_skipped):
            report.skipped.append(model.name)
            return
        try:
            model.build(
                warehouse,
                {**(labels or {}), BUILT_FROM: model.sources(warehouse)},
                before_publish,
            )
        except Exception as error:
            log.error("model %s failed: %s", model.name, error)
            report.failed[model.name] = error
        else:
            log.info(
                "built %s %s",
                model.materialization,
                warehouse.catalog_name(model.relation),
            )
            report.built.append(model.name)

    for _, group in groupby(models, key=lambda model: model.schema):
        layer = list(group)
        if [
            model.relation for model in layer
        ] == _SHARED_SCAN_DIMENSIONS and not failed_or_skipped:
            layer = _with_shared_scan(warehouse, layer)
        run_concurrently(
            warehouse.spark, *(partial(try_build, model) for model in layer)
        )
        failed_or_skipped += [
            model for model in layer if model.name not in report.built
        ]
    return report


def _with_shared_scan(warehouse: Warehouse, layer: list[Model]) -> list[Model]:
    """Return the dimension models with precomputed members. On error, each scans staging and can fail independently."""
    try:
        member_dfs = dimensions.extract_dimension_members(warehouse.read_table(STAGING))
    except Exception as error:
        log.warning("the dimensions could not share a scan: %s", error)
        return layer
    return [
        replace(model, reduced_input=df)
        for model, df in zip(layer, member_dfs, strict=True)
    ]


def _depends_on_any(model: Model, candidates: Collection[Model]) -> bool:
    return any(candidate.relation in model.inputs for candidate in candidates)
