"""Native column expressions that trigger no actions, shuffles or Python UDFs."""
