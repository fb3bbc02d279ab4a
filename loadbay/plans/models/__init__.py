"""Models of carton weight, verification risk and print volume."""
