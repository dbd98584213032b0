"""Jobs that train direction models and compare training configurations."""
