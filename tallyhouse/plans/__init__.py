"""Batch jobs, organized into one package per domain.

A job is a function of ``(spark, data_dir)`` that reads raw tables and returns its result. Its logic lives in a
DataFrame transformation in the same module, reusable on any input with the same schema.
"""
