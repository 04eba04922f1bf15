"""SQL parsing with Spark's Catalyst parser. Statements are rewritten as logical plans, never as SQL text."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.errors import ParseException
from pyspark.sql import Column, DataFrame, SparkSession

from tillbook.errors import UnsupportedStatementError

_CATALYST = "org.apache.spark.sql.catalyst"


@dataclass(frozen=True)
class Query:
    """An unresolved, read-only logical plan."""

    spark: SparkSession
    plan: JavaObject

    def evaluate(
        self, tables: Mapping[str, DataFrame], parameters: Mapping[str, Column]
    ) -> DataFrame:
        """Return the query result, exposing ``tables`` as query-scoped CTEs and binding ``parameters`` as values."""
        spark = self.spark
        plan = self.plan
        session = self.spark._jsparkSession
        views = {name: f"{name}_{uuid.uuid4().hex}" for name in tables}
        if views:
            ctes = ", ".join(
                f"{name} AS (TABLE {view})" for name, view in views.items()
            )
            plan = (
                _get_parser(spark)
                .parsePlan(f"WITH {ctes} SELECT 1")
                .withNewChildren(_to_scala_seq(spark, [plan]))
            )
        if parameters:
            values = [session.expression(value._jc) for value in parameters.values()]
            plan = _create_catalyst_node(
                spark, "analysis.NameParameterizedQuery", plan, list(parameters), values
            )
        try:
            for name, view in views.items():
                tables[name].createTempView(view)
            return DataFrame(
                getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset").ofRows(
                    session, plan
                ),
                spark,
            )
        finally:
            for view in views.values():
                spark.catalog.dropTempView(view)


@dataclass(frozen=True)
class Insert:
    """An ``INSERT`` of the ``source`` rows into ``columns``, or into all columns if the list is empty."""

    table: str
    columns: list[str]
    source: Query


@dataclass(frozen=True)
class Rewrite:
    """An ``UPDATE`` of ``columns``, or a ``DELETE`` if the list is empty.

    ``matched`` selects the affected rows, followed by one new value per updated column.
    """

    table: str
    columns: list[str]
    matched: Query


def parse(spark: SparkSession, statement: str) -> Query | Insert | Rewrite:
    """Parse a single query or a plain ``INSERT``, ``UPDATE`` or ``DELETE``, and reject anything else."""
    try:
        plan = _get_parser(spark).parsePlan(statement)
        has_with_clause = plan.nodeName() == "UnresolvedWith"
        body = plan.child() if has_with_clause else plan

        def build_query(subplan: JavaObject) -> Query:
            return Query(
                spark,
                (
                    plan.withNewChildren(_to_scala_seq(spark, [subplan]))
                    if has_with_clause
                    else subplan
                ),
            )

        match body.nodeName():
            case "InsertIntoStatement":
                if body.overwrite() or body.byName() or body.partitionSpec().nonEmpty():
                    raise UnsupportedStatementError(
                        "an INSERT cannot use OVERWRITE, BY NAME or PARTITION here"
                    )
                columns = [
                    name.lower() for name in _from_scala_seq(body.userSpecifiedCols())
                ]
                return Insert(
                    _get_table_name(body.table()), columns, build_query(body.query())
                )
            case "UpdateTable":
                assignments = _from_scala_seq(body.assignments())
                columns = [
                    assignment.key().nameParts().last().lower()
                    for assignment in assignments
                ]
                matched = _build_matched_rows_plan(
                    spark,
                    body.table(),
                    _from_scala_seq(body.condition().toList()),
                    assignments,
                )
                return Rewrite(
                    _get_table_name(body.table()), columns, build_query(matched)
                )
            case "DeleteFromTable":
                matched = _build_matched_rows_plan(
                    spark, body.table(), [body.condition()], []
                )
                return Rewrite(_get_table_name(body.table()), [], build_query(matched))
        return Query(spark, _parse_query(spark, statement))
    except ParseException as error:
        raise UnsupportedStatementError(
            f"not a query, INSERT, UPDATE or DELETE: {error}"
        ) from error


def _parse_query(spark: SparkSession, statement: str) -> JavaObject:
    """Parse a valid statement with the query-only grammar, which rejects commands.

    That grammar also rejects a trailing semicolon, so retry without it on failure.
    """
    try:
        return _get_parser(spark).parseQuery(statement)
    except ParseException:
        if ";" not in statement:
            raise
    return _parse_query(spark, statement.rpartition(";")[0])


def _get_table_name(target: JavaObject) -> str:
    if target.nodeName() == "SubqueryAlias":
        # Spark reserves no keywords, so it parses a WHERE without a condition as a table alias.
        if target.alias().upper() == "WHERE":
            raise UnsupportedStatementError("WHERE lacks its condition")
        target = target.child()
    if target.nodeName() != "UnresolvedRelation":
        raise UnsupportedStatementError("the table to change must be given by its name")
    return target.tableName().lower()


def _build_matched_rows_plan(
    spark: SparkSession,
    plan: JavaObject,
    conditions: Sequence[JavaObject],
    assignments: Sequence[JavaObject],
) -> JavaObject:
    for condition in conditions:
        plan = _create_catalyst_node(spark, "plans.logical.Filter", condition, plan)
    projections = [_get_parser(spark).parseExpression("*")]
    for index, assignment in enumerate(assignments):
        alias = _get_parser(spark).parseExpression(f"NULL AS _assigned_{index}")
        projections.append(
            alias.withNewChildren(_to_scala_seq(spark, [assignment.value()]))
        )
    return _create_catalyst_node(spark, "plans.logical.Project", projections, plan)


def _get_parser(spark: SparkSession) -> JavaObject:
    return spark._jsparkSession.sessionState().sqlParser()


def _create_catalyst_node(
    spark: SparkSession, class_name: str, *args: Any
) -> JavaObject:
    jvm_args = (
        _to_scala_seq(spark, arg) if isinstance(arg, list) else arg for arg in args
    )
    return getattr(spark._jvm, f"{_CATALYST}.{class_name}")(*jvm_args)


def _to_scala_seq(spark: SparkSession, items: list) -> JavaObject:
    return spark._jvm.PythonUtils.toSeq(items)


def _from_scala_seq(sequence: JavaObject) -> list:
    return [sequence.apply(index) for index in range(sequence.size())]
