"""The keyed page store: current state, history and maintenance."""
