"""Models trained on registry data: recommendations, removal risk and package communities."""
