from blotter.cli import main

raise SystemExit(main())
