"""Jobs that write output: loading exports, building and validating the marts, auditing and backfilling."""
