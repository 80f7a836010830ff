"""Fare estimates based on the published tariff, using only data available at pickup."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.features.geography import (
    AREA_COLUMNS,
    ENDPOINT_ZONE_COLUMNS,
    area_indicator_sql,
)
from farelens.features.steps import step
from farelens.functions import clock
from farelens.schema import (
    DISTANCE,
    DROPOFF_ZONE,
    JFK,
    LAGUARDIA,
    NEWARK,
    PICKUP,
    PICKUP_ZONE,
)

CHARGES = (
    "est_base_fare",
    "est_congestion_surcharge",
    "est_extra",
    "est_airport_fee",
    "est_improvement_surcharge",
    "est_mta_tax",
)
ESTIMATE = "est_total_fare_without_tolls"

# Tariff rates and fees, in dollars.
INITIAL_CHARGE = 3.0
PER_MILE = 3.5
FLAT_FARE = 70.0
CONGESTION_SURCHARGE = 2.5
NIGHT_EXTRA = 1.0
PEAK_EXTRA = 2.5
FLAT_FARE_PEAK_EXTRA = 5.0
AIRPORT_PICKUP_FEE = 2.5
LAGUARDIA_FEE = 5.0
NEWARK_FEE = 20.0
IMPROVEMENT_SURCHARGE = 1.0
TRANSIT_TAX = 0.5


@step(
    needs=[PICKUP, DISTANCE, PICKUP_ZONE, DROPOFF_ZONE, *AREA_COLUMNS],
    adds=[*CHARGES, ESTIMATE],
)
def add_tariff(trips: DataFrame) -> DataFrame:
    """Add the six estimated charges and their sum."""
    in_manhattan = {
        endpoint: f"{area_indicator_sql(endpoint, 'boro', 'Manhattan')} = 1"
        for endpoint in ENDPOINT_ZONE_COLUMNS
    }
    is_flat_fare = f"{PICKUP_ZONE} = {JFK} AND {in_manhattan['dropoff']} OR {DROPOFF_ZONE} = {JFK} AND {in_manhattan['pickup']}"
    in_congestion_zone = " OR ".join(
        f"{in_manhattan[endpoint]} AND {area_indicator_sql(endpoint, 'sz', 'Yellow Zone')} = 1"
        for endpoint in ENDPOINT_ZONE_COLUMNS
    )
    airport_fees = {
        f"{PICKUP_ZONE} IN ({JFK}, {LAGUARDIA})": AIRPORT_PICKUP_FEE,
        f"{LAGUARDIA} IN ({PICKUP_ZONE}, {DROPOFF_ZONE})": LAGUARDIA_FEE,
        f"{NEWARK} IN ({PICKUP_ZONE}, {DROPOFF_ZONE})": NEWARK_FEE,
    }
    peak_extra = F.expr(f"IF({is_flat_fare}, {FLAT_FARE_PEAK_EXTRA}D, {PEAK_EXTRA}D)")
    extra = F.when(clock.in_night_tariff(PICKUP), NIGHT_EXTRA).when(
        clock.in_peak_tariff(PICKUP), peak_extra
    )
    charges = {
        "est_base_fare": F.expr(
            f"IF({is_flat_fare}, {FLAT_FARE}D, {INITIAL_CHARGE}D + {PER_MILE}D * nanvl({DISTANCE}, NULL))"
        ),
        "est_congestion_surcharge": F.expr(
            f"IF({in_congestion_zone}, {CONGESTION_SURCHARGE}D, 0D)"
        ),
        "est_extra": extra.otherwise(0.0),
        "est_airport_fee": F.expr(
            " + ".join(
                f"IF({condition}, {fee}D, 0D)"
                for condition, fee in airport_fees.items()
            )
        ),
        "est_improvement_surcharge": F.lit(IMPROVEMENT_SURCHARGE),
        "est_mta_tax": F.lit(TRANSIT_TAX),
    }
    return trips.withColumns(charges).withColumn(ESTIMATE, F.expr(" + ".join(charges)))
