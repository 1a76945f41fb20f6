"""Pipeline stages and runnable jobs built from the operators."""
