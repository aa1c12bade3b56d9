"""Shared column expressions that define the business rules in one place. All of them run in the JVM."""
