"""Taxi telemetry jobs and reports, built on the generic operators."""
