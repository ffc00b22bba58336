"""Reusable Column builders: rounding and safe division, calendar periods, forecast metrics and
status bands. All are built-in Spark expressions, so they stay inside whole-stage codegen."""
