"""Where data comes from and goes to: the raw lake, feed tables, API answers."""
