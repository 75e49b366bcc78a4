"""Reusable DataFrame -> DataFrame steps.  Column names are parameters, so the steps serve any
panel of cumulative counters, not only the two feeds this package ships jobs for."""
