"""Analysis tables that give context for the weekly alerts: brands, brand distribution, stores and menus."""
