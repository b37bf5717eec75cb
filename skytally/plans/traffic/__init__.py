"""Analyses of traffic trends, geographic flows and operating efficiency."""
