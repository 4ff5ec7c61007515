"""Incremental jobs built on Structured Streaming.

Every job takes an ``inbox`` directory and a ``target`` directory, processes the data that has arrived since its last
run, then stops and returns its output table. A failed job can be rerun without data loss or double counting.

There are no watermarks, because rows that arrive weeks late must still be counted. Small aggregates use Spark's state
store. State that grows with the number of adverts is kept in tables that are either bucketed by key or filtered to the
batch's ID or time range, so a batch does not shuffle the full history.
"""
