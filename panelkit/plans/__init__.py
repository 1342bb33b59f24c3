"""Jobs composed from the operators.

indicators  staged indicator table (the spine) and indicator views
food        staged food table and food-row audits
survey      staged survey table and survey views
panel       the 26-column panel
refresh     staging, publishing and the refresh entry point
"""
