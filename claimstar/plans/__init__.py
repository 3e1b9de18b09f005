"""The claims star: dimensions, roll-ups, fact, checks, diagnostics, reports and the warehouse build."""
