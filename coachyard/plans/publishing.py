"""Publish the four views and their base tables to the Spark catalog for any session to query.

They last as long as the catalog does: for the application's lifetime by default, or permanently
with a metastore. The catalog stores views as SQL, so the definitions in ``reports.views`` are
duplicated here. Tests verify that both implementations return the same rows.
"""

from __future__ import annotations

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coachyard.catalog.reporting import CUSTOMERS, LOOKUPS, ROUTES, TICKETS, TRIPS
from coachyard.catalog.rules import sql_literal
from coachyard.catalog.table import Table
from coachyard.functions.terms import AGE_BANDS, OLDEST_AGE_BAND
from coachyard.operators.literals import create_empty_df
from coachyard.operators.mutations import delete_where, union_all
from coachyard.policy import BUSINESS_DATE
from coachyard.reports.views import summarize_views
from coachyard.scratch import materialize_bulk, new_scratch_path
from coachyard.session import map_concurrently
from coachyard.sources.tables import Source, Tables, open_tables

DATABASE = "coachyard"

_TRIPS_2016_SQL = "SELECT * FROM {db}.trips WHERE trip_date BETWEEN DATE '2016-01-01' AND DATE '2016-12-31'"
_TRAVELLERS_SQL = f"""
    SELECT name, gender, birth_date, tickets
    FROM (SELECT customer_id, count(*) AS tickets
          FROM {{db}}.tickets LEFT SEMI JOIN ({_TRIPS_2016_SQL}) USING (trip_id)
          GROUP BY customer_id)
    JOIN {{db}}.customers USING (customer_id) JOIN {{db}}.cities_states USING (city_state_id)"""
_AGE_BAND_CASES_SQL = " ".join(
    f"WHEN 2016 - year(birth_date) <= {age} THEN '{name}'" for age, name in AGE_BANDS
)

_VIEW_DEFINITIONS = {
    "vw_customer_ticket_summary": """
        SELECT customer_id, first_name, last_name, birth_date,
               years - int(add_months(birth_date, 12 * years) > {today}) AS age,
               zeroifnull(tickets) AS tickets_bought
        FROM (SELECT *, year({today}) - year(birth_date) AS years FROM {db}.customers)
        LEFT JOIN (SELECT customer_id, count(*) AS tickets FROM {db}.tickets GROUP BY customer_id)
            USING (customer_id)
        ORDER BY tickets_bought DESC, customer_id LIMIT 50""",
    "vw_top_routes_by_weekday_2016": f"""
        SELECT * EXCEPT (place) FROM (
            SELECT route_id, city.name AS origin_city, weekday_id, weekdays.name AS weekday_name,
                   trip_count,
                   row_number() OVER (PARTITION BY weekday_id ORDER BY trip_count DESC, route_id)
                       AS place
            FROM (SELECT route_id, count(*) AS trip_count FROM ({_TRIPS_2016_SQL}) GROUP BY route_id)
            JOIN {{db}}.routes USING (route_id) JOIN {{db}}.weekdays USING (weekday_id)
            JOIN {{db}}.cities_states city ON city_state_id = city_state_id_origin)
        WHERE place <= 5""",
    "vw_city_trip_gender_2016": f"""
        SELECT * EXCEPT (city) FROM (
            SELECT lower(rtrim(name)) AS city, min(name) AS name, sum(tickets) AS trips_total,
                   sum(IF(lower(rtrim(gender)) = 'm', tickets, 0)) AS trips_male,
                   sum(IF(lower(rtrim(gender)) = 'f', tickets, 0)) AS trips_female
            FROM ({_TRAVELLERS_SQL}) GROUP BY 1 ORDER BY trips_total DESC, city LIMIT 10)""",
    "vw_city_agegroup_2016": f"""
        SELECT name, customers_cnt, trip_cnt, age_group FROM (
            SELECT *, row_number() OVER (
                PARTITION BY age_group ORDER BY customers_cnt DESC, trip_cnt DESC, city) AS place
            FROM (SELECT CASE {_AGE_BAND_CASES_SQL} ELSE '{OLDEST_AGE_BAND}' END AS age_group,
                         lower(rtrim(name)) AS city, min(name) AS name,
                         count(*) AS customers_cnt, sum(tickets) AS trip_cnt
                  FROM ({_TRAVELLERS_SQL}) WHERE name IS NOT NULL GROUP BY 1, 2))
        WHERE place <= 2""",
}


def serve_current_views(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    database: str = DATABASE,
    cutoff: date = date(2016, 7, 1),
) -> DataFrame:
    """Publish the views, append tickets in two batches, and summarize the views after each batch.

    The first batch holds tickets purchased before ``cutoff``. A separate session queries the views
    using only their catalog names. Every run starts from an empty tickets table.
    """
    tables = open_tables(spark, source)
    publish_catalog(
        tables.replacing(tickets=create_empty_df(spark, TICKETS)), output, database
    )
    tickets = tables["tickets"]
    before_cutoff = col("purchase_date") < cutoff
    reader_session, summaries = spark.newSession(), []
    for batch_id, batch in enumerate(
        [tickets.where(before_cutoff), delete_where(tickets, before_cutoff)], 1
    ):
        append_tickets(batch, database)
        reader_session.catalog.refreshTable(f"{database}.tickets")
        summary = summarize_views(reader_session, f"{database}.").selectExpr(
            f"{batch_id} AS delivery", "*"
        )
        summaries.append(materialize_bulk(summary, reader=spark))
    return union_all(summaries)


def publish_catalog(
    tables: Tables,
    folder: str | None = None,
    database: str = DATABASE,
    today: date = BUSINESS_DATE,
) -> None:
    """Write the base tables, register them in ``database``, and create the views.

    Data is written to a new folder, and existing tables are repointed only after all writes finish.
    """
    spark = tables.spark
    folder = folder or new_scratch_path(spark, "catalog")
    snapshot_path = f"{folder}/published/{uuid4().hex}"
    base_tables = (TICKETS, TRIPS, ROUTES, CUSTOMERS, *LOOKUPS)

    def write_table(table: Table) -> None:
        tables[table.name].write.parquet(f"{snapshot_path}/{table.name}")

    map_concurrently(spark, write_table, base_tables)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {sql_literal(str(folder))}"
    )
    for table in base_tables:
        table_name = f"{database}.{table.name}"
        location = sql_literal(f"{snapshot_path}/{table.name}")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({table.ddl}) USING parquet LOCATION {location}"
        )
        spark.sql(f"ALTER TABLE {table_name} SET LOCATION {location}")
    for view, definition in _VIEW_DEFINITIONS.items():
        query = definition.format(db=database, today=sql_literal(today))
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{view} AS {query}")


def append_tickets(batch: DataFrame, database: str = DATABASE) -> None:
    """Append tickets. Sessions that already read the table need ``REFRESH TABLE`` to see them."""
    batch.select(*TICKETS.columns).write.insertInto(f"{database}.tickets")
