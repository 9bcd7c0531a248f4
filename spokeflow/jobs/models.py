"""Build the core layer: staging views over the raw tables and the star schema materialized from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.dates import date_of
from spokeflow.functions.days import Days
from spokeflow.functions.joins import semi_join_on_id
from spokeflow.jobs.concurrency import run_concurrently
from spokeflow.operators import staging, star
from spokeflow.sources.editions import Edition
from spokeflow.sources.scratch import checkpointed
from spokeflow.sources.warehouse import CORE, Warehouse
from spokeflow.sources.writers import periods_side_by_side, repartition_for_writer_limit

VIEW, TABLE = "view", "table"
MODEL_KINDS = {
    "stg_cycle_hire": VIEW,
    "stg_cycle_stations": VIEW,
    "fact_trips": TABLE,
    "dim_stations": TABLE,
    "dim_dates": TABLE,
}
CORE_TABLES = tuple(model for model, kind in MODEL_KINDS.items() if kind == TABLE)

# Yearly partitions let the route table prune old trips, and are usually few enough to write without a shuffle.
FACT_PERIOD = "year(trip_start)"


def register_layer_views(snapshot: Edition) -> None:
    """Register each published table of a layer as a temp view in this session."""
    for table in snapshot.tables:
        snapshot.read(table).createOrReplaceTempView(table)


def publish_staging(
    raw_trips: DataFrame, raw_stations: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Register both staging views in this session and return the staged trips and stations."""
    stations = staging.stg_cycle_stations(raw_stations)
    trips = staging.stg_cycle_hire(raw_trips, stations)
    stations.createOrReplaceTempView("stg_cycle_stations")
    trips.createOrReplaceTempView("stg_cycle_hire")
    return trips, stations


def build_star_schema(
    warehouse: Warehouse,
    raw_trips: DataFrame,
    raw_stations: DataFrame,
    delivery: int = 0,
) -> None:
    """Build and publish all five models. The three tables are replaced atomically and tagged with `delivery`."""
    trips, stations = publish_staging(raw_trips, raw_stations)
    with warehouse.new_edition(CORE) as draft, periods_side_by_side(warehouse.spark):

        def write_fact() -> None:
            partitioned_trips = repartition_for_writer_limit(
                trips, F.year(date_of("start_date"))
            )
            draft.replace(
                "fact_trips", star.fact_trips(partitioned_trips, stations), FACT_PERIOD
            )

        run_concurrently(
            warehouse.spark,
            [
                write_fact,
                lambda: draft.replace("dim_stations", star.dim_stations(stations)),
                lambda: draft.replace("dim_dates", star.dim_dates(trips)),
            ],
        )
        draft.facts["delivery"] = delivery
    register_layer_views(draft)


def _build_dim_dates(fact: DataFrame) -> DataFrame:
    return star.dim_dates(
        fact.withColumnsRenamed(
            {"trip_start_ts": "start_date", "trip_end_ts": "end_date"}
        )
    )


def upsert_star_schema(warehouse: Warehouse, rentals: DataFrame, delivery: int) -> None:
    """Upsert raw `rentals` (one row per rental) into the fact table and refresh the affected dates in `dim_dates`."""
    with warehouse.new_edition(CORE) as draft:
        stations = draft.read("dim_stations")
        upserts = checkpointed(
            star.fact_trips(staging.stg_cycle_hire(rentals, stations), stations)
        )
        dates = _build_dim_dates(
            upserts.unionByName(
                semi_join_on_id(draft.read("fact_trips"), upserts, "rental_id")
            )
        )
        days = Days.of({day for (day,) in dates.select(F.unix_date("date")).collect()})
        draft.upsert("fact_trips", upserts, ["rental_id"])
        affected_trips = draft.read("fact_trips").filter(
            days.have_date("trip_start") | days.have_date("trip_end")
        )
        unaffected_dates = draft.read("dim_dates").filter(~days.have_date("date"))
        draft.replace(
            "dim_dates",
            unaffected_dates.union(_build_dim_dates(affected_trips)).distinct(),
        )
        draft.facts["delivery"] = delivery
    register_layer_views(draft)


def read_model(warehouse: Warehouse, model: str) -> DataFrame:
    """Read a published model. Views resolve to the version most recently registered in this session."""
    return (
        warehouse.spark.table(model)
        if MODEL_KINDS[model] == VIEW
        else warehouse.load_table(CORE, model)
    )
