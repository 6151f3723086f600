from pubimpact.cli import main

raise SystemExit(main())
